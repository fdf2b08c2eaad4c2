"""Estimates over staging that stay within a stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.operators.dimensions import with_rounded_position


def approx_distinct_locations(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct rounded crash positions per borough, by HyperLogLog++.

    ``rsd`` is the relative standard deviation (0.01 keeps estimates well within
    5%); the sketch is merged across partitions, so memory per task is fixed.
    """
    return (
        with_rounded_position(staging)
        .where(F.col("coordinate_id").isNotNull())
        .groupBy("borough")
        .agg(F.approx_count_distinct("coordinate_id", rsd).cast("double").alias("distinct_locations"))
    )


def top_streets(staging: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` on-streets with most staged collisions.

    Counts come from one partially aggregated pass (each task keeps one counter
    per street it sees and spills when needed), so they are exact, which meets
    any error bound; the top ``k`` are taken with a bounded top-k, never a sort
    of all streets on one task.
    """
    return (
        staging.where(F.col("on_street_name") != F.lit(""))
        .groupBy(F.col("on_street_name").alias("on_street"))
        .agg(F.count(F.lit(1)).cast("double").alias("collisions"))
        .orderBy(F.col("collisions").desc(), F.col("on_street").asc())
        .limit(k)
    )
