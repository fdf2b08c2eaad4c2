"""Version choice, filters, validation and rejects on hand-built rows."""

import datetime as dt
import os
import tempfile

import pytest

from collistar.operators.versions import latest_versions, record_edit_history
from collistar.plans.staging import Staged, read_staging, stage_records, write_staging
from tests.rows import raw_frame, raw_row

T0 = dt.datetime(2020, 1, 1, 3, 0, 0)
T1 = dt.datetime(2020, 4, 1, 3, 0, 0)


def build(spark):
    rows = [
        raw_row(collision_id="1"),
        raw_row(collision_id="1"),  # exact repeat
        raw_row(collision_id="2", number_of_persons_injured="1"),
        raw_row(collision_id=" 2 ", fetch_batch=2, fetched_at=T1, number_of_persons_injured="2"),  # edit
        raw_row(collision_id="3", number_of_persons_injured="1"),
        raw_row(collision_id="3", number_of_persons_injured="2"),  # conflict at the same fetch time
        raw_row(collision_id="4", contributing_factor_vehicle_1="Unspecified"),  # filtered: no factor
        raw_row(collision_id="5", latitude="0.0"),  # filtered: zero coordinate
        raw_row(collision_id="6", crash_date="2019-02-30T00:00:00.000"),  # bad date
        raw_row(collision_id="7", crash_time="25:00"),  # bad time
        raw_row(collision_id=None),  # no id
        raw_row(collision_id="x9"),  # no integer id
        raw_row(collision_id="8", vehicle_type_code1=None, vehicle_type_code_4="  Bus\t"),
        raw_row(collision_id="9", contributing_factor_vehicle_1="", vehicle_type_code1="UNKNOWN", vehicle_type_code2=""),
        raw_row(collision_id="10", latitude="NaN", zip_code="07123", number_of_cyclist_injured="1.5"),
    ]
    return raw_frame(spark, rows)


def test_staging_rows(spark):
    staged = stage_records(build(spark))
    rows = {r["collision_id"]: r for r in staged.staging.collect()}
    assert sorted(rows) == [1, 2, 8, 9, 10]
    assert rows[2]["number_of_persons_injured"] == 2
    assert rows[8]["vehicle_type_code_4"] == "Bus" and rows[8]["vehicle_type_code_1"] == ""
    assert rows[9]["contributing_factor_vehicle_1"] == ""
    assert rows[10]["zip_code"] == 7123 and rows[10]["number_of_cyclist_injured"] == 0
    assert rows[1]["crash_time"] == "07:05:00" and str(rows[1]["crash_date"]) == "2019-12-31"
    assert rows[1]["borough"] == "" and rows[1]["zip_code"] == -1


def test_rejects_with_reasons(spark):
    staged = stage_records(build(spark))
    got = sorted((r["collision_id"] or "", r["reason"]) for r in staged.rejects.collect())
    assert got == [
        ("", "bad_id"),
        ("3", "conflict"),
        ("3", "conflict"),
        ("6", "bad_date"),
        ("7", "bad_time"),
        ("x9", "bad_id"),
    ]


def test_latest_versions_and_history(spark):
    raw = build(spark)
    latest = {r["id"]: r for r in latest_versions(raw).collect()}
    assert 3 not in latest and latest[2]["fetch_batch"] == 2
    history = {r["collision_id"]: r for r in record_edit_history(raw).collect()}
    assert sorted(history) == [2, 3]
    assert history[2]["changed_fields"] == ["collision_id", "number_of_persons_injured"]
    assert (history[2]["first_batch"], history[2]["last_batch"]) == (1, 2)


def test_empty_input(spark):
    staged = stage_records(raw_frame(spark, []))
    assert staged.staging.count() == 0 and staged.rejects.count() == 0


def test_repeated_ids_leave_the_table_as_it_was(spark):
    staged = stage_records(raw_frame(spark, [raw_row(collision_id="1")]))
    root = tempfile.mkdtemp(prefix="refused-")
    twice = Staged(rows=staged.rows.unionAll(staged.rows), rejects=staged.rejects)
    with pytest.raises(ValueError, match="repeated collision_id 1"):
        write_staging(twice, f"{root}/staging", f"{root}/rejects")
    assert read_staging(spark, f"{root}/staging").count() == 0 and not os.path.exists(f"{root}/staging/batch=0")
    write_staging(staged, f"{root}/staging", f"{root}/rejects")
    assert read_staging(spark, f"{root}/staging").count() == 1
