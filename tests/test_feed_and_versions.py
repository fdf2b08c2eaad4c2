"""Range reads of the feed, version choice in any time zone, and label lookups of either plan."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from collistar import spec
from collistar.operators.cleaning import casualty_totals
from collistar.operators.facts import fact_rows
from collistar.plans.staging import stage_records
from collistar.sources import feed
from tests.rows import raw_frame, raw_row


@pytest.mark.parametrize("width", [1, 7, 30_000])
def test_ranges_keep_ids_of_every_form(spark, width):
    ids = ["5", " +5", "-3", "1234567890123456789", "29999", "30000", "x", None, "1.5"]
    rows = [raw_row(collision_id=i) for i in ids] + [raw_row(collision_id="6", latitude="0")]
    path = tempfile.mkdtemp(prefix="pages-") + "/pages"
    feed.write_pages(raw_frame(spark, rows), path, width)
    read = lambda lower: sorted(r.collision_id for r in feed.read_ranges(spark, path, lower, width).collect())
    assert read(0) == sorted(["5", " +5", "1234567890123456789", "29999", "30000"])
    assert read(30_000) == ["1234567890123456789", "30000"]
    assert read(-3) == sorted(["5", " +5", "-3", "1234567890123456789", "29999", "30000"])
    assert feed.read_ranges(spark, path, 0, width).columns == spec.STAGING_COLUMNS


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_newest_version_in_an_hour_that_a_zone_skips(spark, zone):
    at = lambda hour, minute: dt.datetime(2021, 3, 14, hour, minute)
    rows = [raw_row(fetched_at=at(2, 30)), raw_row(fetched_at=at(3, 15), number_of_persons_injured="4")]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        staged = stage_records(raw_frame(spark, rows))
        assert [r.number_of_persons_injured for r in staged.staging.collect()] == [4]
        assert staged.rejects.count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_both_lookup_plans_give_the_same_facts(spark):
    rows = [
        raw_row(collision_id="1", latitude="NaN", vehicle_type_code2="Bus"),
        raw_row(collision_id="2", contributing_factor_vehicle_1="", contributing_factor_vehicle_3="Glare"),
        raw_row(collision_id="3", contributing_factor_vehicle_1="Unlisted"),
    ]
    staging = stage_records(raw_frame(spark, rows)).staging
    keys = spark.createDataFrame([("factor", "Glare", 1), ("vehicle", "Sedan", 1), ("vehicle", "Bus", 2)], "slot_group string, original string, label_id bigint")
    plans = [sorted(map(str, fact_rows(staging, keys, limit).collect())) for limit in (10, 0)]
    assert plans[0] == plans[1]
    first = fact_rows(staging, keys, 0).where("collision_id = 1").first()
    assert (first.coordinate_id, first.contributing_factor1_id, first.vehicle1_id, first.vehicle2_id) == (None, 1, 1, 2)


def test_totals_too_large_to_be_true_are_null(spark):
    staging = stage_records(raw_frame(spark, [raw_row(number_of_persons_injured="2147483647", number_of_cyclist_injured="1", number_of_persons_killed="2")])).staging
    assert tuple(casualty_totals(staging).drop("collision_id").first()) == (None, 2, None)
