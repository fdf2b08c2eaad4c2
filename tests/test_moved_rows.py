"""Rows of ids that came once are not shuffled to choose versions; repeated ones are chosen by either join."""

import datetime as dt
import tempfile

import pytest

from collistar import spec
from collistar.operators.versions import Deliveries, choose_versions
from collistar.plans.staging import stage_records
from collistar.plans.star import load_star, write_star
from collistar.plans.sync import newest_versions
from collistar.operators.places import reached_cells
from collistar.plans import stored_cubes, stored_star, warehouse
from collistar.sources import tables
from collistar.sources.store import Draft, Store
from tests.rows import raw_frame, raw_row


def exchanged_columns(df):
    """The columns of the widest shuffle in the plan of ``df``."""
    plan, widest = df._jdf.queryExecution().executedPlan().toString(), 0
    assert "SortAggregate" not in plan
    return max([widest, *(line.count("#") for line in plan.splitlines() if "Exchange hashpartitioning" in line)])


def test_rows_that_came_once_stay_where_they_are(spark):
    staged = stage_records(raw_frame(spark, [raw_row(collision_id=str(i)) for i in range(20)]))
    assert exchanged_columns(staged.staging) == 0 and staged.staging.count() == 20
    assert exchanged_columns(newest_versions(staged.rows)) == 0


@pytest.mark.parametrize("limit", [0, 10])
def test_newest_rows_and_conflicts_of_repeated_ids(spark, limit):
    at = lambda day: dt.datetime(2021, 3, day)
    rows = [
        raw_row(collision_id="1"),
        raw_row(collision_id=" 2", fetched_at=at(1), borough="old"),
        raw_row(collision_id="2", fetched_at=at(2), borough="new"),
        raw_row(collision_id="2", fetched_at=at(2), borough="new", fetch_batch=3),
        *[raw_row(collision_id="3", fetched_at=at(2), borough=b) for b in "aab"],
        raw_row(collision_id="3", fetched_at=at(1)),
        raw_row(collision_id="x"),
    ]
    found = Deliveries(raw_frame(spark, rows), limit=limit)
    chosen = {r.id: (r.borough, r[spec.FETCH_BATCH], r.conflict) for r in found.chosen().collect()}
    assert chosen[1] == (None, 1, False) and chosen[2] == ("new", 3, False) and chosen[3][2] and len(chosen) == 3
    assert sorted(r.borough for r in found.conflicts().collect()) == ["a", "b"]
    assert choose_versions(raw_frame(spark, rows)).count() == 3


@pytest.mark.parametrize("load", ["first load", "sync runs"])
def test_rows_are_dealt_out_once(spark, monkeypatch, load):
    dealt, write = [], Draft.write

    def watched(self, name, df, by=None, in_order=False):
        if name in ("staging", "fact_accidents") and not in_order:
            dealt.append(name)
        return write(self, name, df, by, in_order)

    monkeypatch.setattr(Draft, "write", watched)
    raw = raw_frame(spark, [raw_row(collision_id=str(i), fetch_batch=i // 5) for i in range(20)])
    lines = spark.createDataFrame([], "slot_group string, line_no bigint, original string, corrected string")
    store = Store(spark, tempfile.mkdtemp(prefix="dealt-"))
    if load == "first load":
        stored_star.store_star(store, stage_records(raw).staging, lines, width=7)
    else:
        stored_star.start_runs(store, lines, width=7)
        stored_star.run_syncs(store, raw)
    assert dealt == []
    for name in ("staging", "fact_accidents"):
        assert sorted(r[0] for r in store.snapshot().read(name).select("collision_id").collect()) == list(range(20))
    facts = store.snapshot().read("fact_accidents").select("collision_id", "accident_id")
    assert {tuple(r) for r in facts.collect()} == {(i, i + 1) for i in range(20)}


@pytest.mark.parametrize("load", ["first load", "sync runs"])
def test_staged_rows_are_sorted_once(spark, monkeypatch, load):
    frame = type(spark.range(1))
    sorts, sort = [], frame.sortWithinPartitions

    def watched(self, *columns, **options):
        if "on_street_name" in self.columns and "collision_id" in self.columns:
            sorts.append(columns)
        return sort(self, *columns, **options)

    monkeypatch.setattr(frame, "sortWithinPartitions", watched)
    raw = raw_frame(spark, [raw_row(collision_id=str(i), fetch_batch=(i + 20) // 50) for i in range(-20, 120)])
    lines = spark.createDataFrame([], "slot_group string, line_no bigint, original string, corrected string")
    store = Store(spark, tempfile.mkdtemp(prefix="sorted-"))
    if load == "first load":
        stored_star.store_star(store, stage_records(raw).staging, lines, width=7)
    else:
        stored_star.start_runs(store, lines, width=7)
        stored_star.run_syncs(store, raw)
    assert len(sorts) == 1
    facts = store.snapshot().read("fact_accidents").select("collision_id", "accident_id")
    assert {tuple(r) for r in facts.collect()} == {(i, i + 21) for i in range(-20, 120)}


def test_a_warehouse_load_tells_how_many_rows_it_sorts(spark, monkeypatch):
    told, build = [], warehouse.fact_build

    def watched(*args, **options):
        told.append(options.get("rows"))
        return build(*args, **options)

    monkeypatch.setattr(warehouse, "fact_build", watched)
    staging = stage_records(raw_frame(spark, [raw_row(collision_id=str(i)) for i in range(20)])).staging
    lines = spark.createDataFrame([], "slot_group string, line_no bigint, original string, corrected string")
    wh = warehouse.Warehouse(spark, tempfile.mkdtemp(prefix="told-"))
    warehouse.load_staged(wh, staging, lines, None, "1")
    assert told == [20]
    assert {tuple(r) for r in wh.fact().select("collision_id", "accident_id").collect()} == {(i, i + 1) for i in range(20)}


def test_rows_without_an_id_share_a_range(spark):
    draft = Store(spark, tempfile.mkdtemp(prefix="ranges-")).draft()
    draft.create("t", spark.createDataFrame([], "id bigint, v string").schema, "id", 10)
    draft.append("t", spark.createDataFrame([(None, "a"), (3, "b"), (-3, "c"), (25, "d")], "id bigint, v string"))
    assert sorted(draft.ranges("t")) == ["-1", "0", "2", "all"]
    assert draft.merge("t", spark.createDataFrame([(25, "e")], "id bigint, v string")) == ["2"]
    assert sorted(r.v for r in draft.read("t").collect()) == ["a", "b", "c", "e"]


def test_only_files_with_missing_keys_are_found(spark):
    root = tempfile.mkdtemp(prefix="files-")
    for batch, first in (("1", 0), ("2", 10)):
        tables.publish_batch(spark.range(first, first + 10).coalesce(1), f"{root}/t", batch)
    stored = tables.read_batches(spark, f"{root}/t", spark.range(1).schema)
    files = tables.files_with_keys_not_in(stored, spark.range(12), "id")
    assert len(files) == 1 and "batch=2" in files[0]
    assert tables.files_with_keys_not_in(stored, spark.range(20), "id") == []
    assert tables.rows_not_in(stored, f"{root}/none", "id", stored.schema) is stored


def test_an_accident_is_entered_in_few_cells(spark):
    events = spark.range(1000).selectExpr("id * 7919 - 4000000 AS _lat", "-id * 6007 AS _lon", "id * 37 AS _minute")
    assert reached_cells(events).count() <= 1000 * 8


def test_facts_are_not_moved_to_find_their_hour(spark, monkeypatch):
    facts = spark.createDataFrame([(1, "a", None, None)], "timestamp_id bigint, address_id string, vehicle1_id bigint, contributing_factor1_id bigint")
    stored = {
        "dim_labels": "slot_group string, label_id bigint, label string",
        "dim_timestamps": "timestamp_id bigint, year int, month int, day int, hour int",
        "dim_addresses": "address_id string, borough string",
    }
    monkeypatch.setattr(Draft, "read", lambda self, name: spark.createDataFrame([], stored[name]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = stored_cubes._described(Store(spark, tempfile.mkdtemp(prefix="cubes-")).draft(), facts, 1)
        assert "hashpartitioning(timestamp_id" not in rows._jdf.queryExecution().sparkPlan().toString() + rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_resumed_load_works_out_missing_facts_only(spark, monkeypatch):
    staging = stage_records(raw_frame(spark, [raw_row(collision_id=str(i)) for i in range(20)])).staging
    lines = spark.createDataFrame([], "slot_group string, line_no bigint, original string, corrected string")
    root, plans, publish = tempfile.mkdtemp(prefix="resumed-"), [], tables.publish_batch
    load_star(staging, lines).fact.where("collision_id % 3 = 0").write.parquet(f"{root}/fact_accidents/batch=stopped")

    def watched(df, table, batch, check=None):
        if table.endswith("fact_accidents"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return publish(df, table, batch, check)

    monkeypatch.setattr(tables, "publish_batch", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = write_star(spark, load_star(staging, lines), root, "again").select("collision_id", "accident_id").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, facts)) == [(i, i + 1) for i in range(20)]
    # Facts get their address keys after the last shuffle, not before it.
    assert 0 < plans[0].index("sha2(") < plans[0].index("Exchange hashpartitioning(collision_id")


def test_stored_rows_stay_where_they_are_while_others_are_replaced(spark, monkeypatch):
    plans, rewrite = [], Draft.rewrite

    def watched(self, name, ranges, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return rewrite(self, name, ranges, df)

    monkeypatch.setattr(Draft, "rewrite", watched)
    draft = Store(spark, tempfile.mkdtemp(prefix="merged-")).draft()
    rows = spark.range(20).selectExpr("id", "'old' AS v")
    draft.create("t", rows.schema, "id", 10)
    draft.append("t", rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        draft.merge("t", spark.range(18, 22).selectExpr("id", "'new' AS v"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert sorted(map(tuple, draft.read("t").collect())) == [(i, "new" if i >= 18 else "old") for i in range(22)]
