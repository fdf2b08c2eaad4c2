"""Suggested corrections and map areas, on all small tables by brute force and on made-up rows by hand."""

import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from collistar import jobs, spec
from collistar.operators.places import crash_hotspots, follow_on_crashes, infer_missing_boroughs
from collistar.operators.review import corrections_history, suggest_corrections
from collistar.plans.staging import stage_records
from tests.rows import raw_frame, raw_row


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best_suggestions(uses):
    """Compares every label with every other one of its group."""
    found = set()
    for (group, a), n in uses.items():
        near = []
        for (other, b), m in uses.items():
            low_a, low_b = a.lower(), b.lower()
            if other == group and m > n and abs(len(low_a) - len(low_b)) * 4 <= max(len(low_a), len(low_b)):
                d = edit_distance(low_a, low_b)
                if d * 4 <= max(len(low_a), len(low_b)):
                    near.append((d, -m, b))
        if near:
            d, _, b = min(near)
            found.add((group, a, n, b, d))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_equal_a_comparison_of_all_labels(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    label = {(r.slot_group, r.original): r.label for r in jobs.apply_corrections(spark, root).collect()}
    uses = {}
    for row in jobs.staging(spark, root).collect():
        for group, columns in spec.GROUPS.items():
            for value in filter(None, (row[c] for c in columns)):
                key = (group, label.get((group, value), value))
                uses[key] = uses.get(key, 0) + 1
    got = [tuple(r) for r in jobs.suggest_corrections(spark, root).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == best_suggestions(uses)


def test_suggestions_find_moved_and_short_labels(spark):
    # Made-up labels: letters added at either end and in the middle, and two too far apart.
    labels = ["Station Wagon"] * 3 + ["xxStation Wagon", "Station Wagonxx", "Statioxxn Wagon", "Van", "Van", "VAN", "Vax", "Bus"]
    raw = raw_frame(spark, [raw_row(collision_id=str(i), vehicle_type_code1=v) for i, v in enumerate(labels, 1)])
    none = spark.createDataFrame([], "slot_group string, line_no bigint, original string, corrected string")
    got = {(r.label, r.suggestion, r.distance) for r in suggest_corrections(stage_records(raw).staging, none).collect()}
    wagon = "Station Wagon"
    assert got == {("xx" + wagon, wagon, 2), (wagon + "xx", wagon, 2), ("Statioxxn Wagon", wagon, 2), ("VAN", "Van", 0)}


def test_suggestions_among_many_labels_that_are_nearly_alike(spark):
    # Made-up staging: 30,000 labels that differ in a few digits, so that nearly every pair is near enough.
    one = stage_records(raw_frame(spark, [raw_row(contributing_factor_vehicle_1="")])).staging
    numbers = spark.range(30_000).withColumn("label", F.format_string("Other factor %05d", "id")).withColumn("copy", F.explode(F.expr("sequence(0, id % 7)")))
    many = one.drop("vehicle_type_code_1").crossJoin(numbers.select(F.col("label").alias("vehicle_type_code_1")))
    none = spark.createDataFrame([], "slot_group string, line_no bigint, original string, corrected string")
    begun = time.monotonic()
    got = {r.label: (r.suggestion, r.distance) for r in suggest_corrections(many, none).collect()}
    assert time.monotonic() - begun < 120
    assert len(got) == sum(i % 7 < 6 for i in range(30_000))
    assert got["Other factor 00000"] == ("Other factor 00006", 1) and got["Other factor 00012"] == ("Other factor 00013", 1)


def test_hotspots_join_cells_that_touch_at_a_corner(spark):
    # Two hot cells touch at a corner across the equator; one lies apart; eight cells have one accident each.
    places = [("-0.001", "10.001")] * 9 + [("0.001", "10.011")] * 9 + [("5.5", "-7.005")] * 9
    places += [(f"{20 + i}.5", "30.5") for i in range(8)]
    rows = [
        raw_row(collision_id=str(i), latitude=a, longitude=b, number_of_cyclist_injured="1")
        for i, (a, b) in enumerate(places, 1)
    ]
    got = {tuple(r) for r in crash_hotspots(stage_records(raw_frame(spark, rows)).staging).collect()}
    assert got == {
        (Decimal("-0.01"), Decimal("10.00"), 2, 18, 18, 0),
        (Decimal("5.50"), Decimal("-7.01"), 1, 9, 9, 0),
    }


def test_boroughs_come_from_zip_code_then_position(spark):
    rows = [
        raw_row(collision_id="1", borough="North", zip_code="100", latitude="1.0001", longitude="1.0001"),
        raw_row(collision_id="2", borough="NORTH", zip_code="100", latitude="1.0001", longitude="1.0001"),
        raw_row(collision_id="3", borough="East", zip_code="100", latitude="2.0001", longitude="1.0001"),
        raw_row(collision_id="4", zip_code="100", latitude="2.0001", longitude="1.0001"),
        raw_row(collision_id="5", zip_code="999", latitude="2.0009", longitude="1.0009"),
        raw_row(collision_id="6", latitude="2.0010", longitude="1.0001"),
    ]
    got = {tuple(r) for r in infer_missing_boroughs(stage_records(raw_frame(spark, rows)).staging).collect()}
    assert got == {(4, "NORTH", "zip"), (5, "EAST", "position"), (6, None, "none")}


def test_history_tells_repeated_and_null_originals_apart(spark):
    versions = [(1, 1, "a", "x"), (2, 1, "a", "y"), (3, 1, None, ""), (4, 3, "a", "x"), (5, 3, None, None), (6, 4, "a", "z"), (7, 4, None, None)]
    versions += [(8, 5, "a", "z"), (9, 5, None, "")]
    rows = spark.createDataFrame(
        [(e, "factor", v, o, c) for e, v, o, c in versions],
        "entry_id bigint, slot_group string, version bigint, original string, corrected string",
    )
    got = {tuple(r)[1:] for r in corrections_history(rows).collect()}
    assert got == {
        (1, "a", 1, "added", None, "x"),
        (1, "a", 2, "added", None, "y"),
        (1, None, 1, "added", None, None),
        (3, "a", 2, "removed", "y", None),
        (4, "a", 1, "changed", "x", "z"),
        (5, None, 0, "none", None, None),
    }


def test_follow_on_crashes_cross_midnight_and_cell_edges(spark):
    def at(i, day, time, lat, lon="-122.000000"):
        return raw_row(collision_id=str(i), crash_date=f"{day}T00:00:00.000", crash_time=time, latitude=lat, longitude=lon)

    rows = [
        at(1, "2019-12-31", "23:30", "45.009999"),
        at(2, "2020-01-01", "0:10", "45.010000"),
        at(3, "2020-01-01", "1:30", "45.019999"),  # 120 minutes and 0.01 degrees after 1
        at(4, "2020-01-01", "1:31", "45.020000"),  # too late and too far for 1
        at(5, "2020-01-01", "1:31", "45.020000"),  # the same minute as 4
        at(6, "2020-01-01", "1:32", "45.020000", "-122.010001"),  # too far west
    ]
    got = sorted(map(tuple, follow_on_crashes(stage_records(raw_frame(spark, rows)).staging).collect()))
    assert got == [(2, 1, 1, 40), (3, 2, 2, 80), (4, 2, 3, 1), (5, 2, 3, 1)]
