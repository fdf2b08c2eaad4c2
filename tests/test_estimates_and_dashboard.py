"""Estimates stay within their bound; the dashboard snapshot equals its panels."""

from pyspark.sql import functions as F

from collistar import jobs
from collistar.operators.dimensions import with_rounded_position


def test_distinct_locations_within_five_percent(spark, small):
    estimates = dict(jobs.approx_distinct_locations(spark, small).collect())
    exact = dict(
        with_rounded_position(jobs.staging(spark, small))
        .where(F.col("coordinate_id").isNotNull())
        .groupBy("borough")
        .agg(F.countDistinct("coordinate_id"))
        .collect()
    )
    assert estimates.keys() == exact.keys()
    for borough, n in exact.items():
        assert abs(estimates[borough] - n) <= 0.05 * n
    assert estimates == dict(jobs.approx_distinct_locations(spark, small).collect())


def test_dashboard_snapshot_holds_every_panel(spark, small):
    long = jobs.dashboard_refresh(spark, small, grain="year")
    panels = {r["panel"]: r["n"] for r in long.groupBy("panel").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(panels) == 8
    by_street = jobs.casualties_by_street(spark, small)
    assert panels["casualties_by_street"] == 2 * by_street.count()
    totals = long.where("panel = 'casualties_over_time' AND metric = 'victims'").agg(F.sum("value")).collect()[0][0]
    assert totals == jobs.casualties_over_time(spark, small).agg(F.sum("victims")).collect()[0][0]
