"""Crashes by map cell: high-risk areas and likely boroughs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collistar import spec
from collistar.operators.cleaning import casualty_columns
from collistar.operators.components import connected_components
from collistar.operators.dimensions import with_rounded_position
from collistar.sources.tables import materialize

# A cell's number is row * CELL_ROW + column, both counted from -1000 degrees, so
# the smallest number of an area is its southernmost, then westernmost cell.
CELL_ROW = 10**7


def cell_number(per_degree: int) -> Column:
    """The cell of a rounded position, null without one; edges round towards minus infinity."""
    south = F.floor(F.col("_lat") * per_degree).cast("bigint") + 1000 * per_degree
    west = F.floor(F.col("_lon") * per_degree).cast("bigint") + 1000 * per_degree
    return F.when(F.col("coordinate_id").isNotNull(), south * CELL_ROW + west)


def _edge(steps: Column, per_degree: int) -> Column:
    return ((steps - 1000 * per_degree).cast("decimal(8,0)") * F.lit(Decimal(1) / per_degree)).cast("decimal(6,2)")


def crash_hotspots(staging: DataFrame) -> DataFrame:
    """Areas of touching cells of 0.01 degrees with at least twice the mean number of accidents.

    The mean is over cells with any accident. Cells touch at a side or a corner.
    Rows without a usable position are left out.
    """
    totals = casualty_columns()
    placed = with_rounded_position(staging).select(
        cell_number(100).alias("cell"), totals["n_injured"].alias("injured"), totals["n_killed"].alias("killed")
    )
    cells = placed.where(F.col("cell").isNotNull()).groupBy("cell").agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("injured").alias("injured"), F.sum("killed").alias("killed")
    )
    mean = cells.agg(F.count(F.lit(1)).alias("_cells"), F.sum("accidents").alias("_all"))
    exact = "decimal(19,0)"
    hot = (
        cells.join(F.broadcast(mean), F.col("accidents").cast(exact) * F.col("_cells").cast(exact) >= F.col("_all").cast(exact) * 2)
        .drop("_cells", "_all")
    )
    # East, and the three cells to the north: each touching pair is met once.
    ahead = F.array(*[F.col("cell") + F.lit(step) for step in (1, CELL_ROW - 1, CELL_ROW, CELL_ROW + 1)])
    links = hot.select(F.col("cell").alias("a"), F.explode(ahead).alias("b")).join(hot.select(F.col("cell").alias("b")), "b")
    areas = connected_components(links).withColumnRenamed("node", "cell")
    return (
        hot.join(areas, "cell", "left")
        .groupBy(F.coalesce("component", "cell").alias("area"))
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("accidents").alias("accidents"),
            F.sum("injured").alias("injured"),
            F.sum("killed").alias("killed"),
        )
        .select(
            _edge(F.expr(f"area div {CELL_ROW}"), 100).alias("south"),
            _edge(F.col("area") % CELL_ROW, 100).alias("west"),
            "cells",
            "accidents",
            "injured",
            "killed",
        )
    )


def _most_frequent_borough(evidence: DataFrame, key: str, name: str) -> DataFrame:
    """Per key its most frequent borough; the first by code points of several."""
    counts = evidence.where(F.col(key).isNotNull()).groupBy(key, "_known").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct(-F.col("_n"), F.col("_known").alias("borough")))
    return counts.groupBy(key).agg(best["borough"].alias(name))


def infer_missing_boroughs(staging: DataFrame) -> DataFrame:
    """The likely borough of each row without one, and whether its zip code or position told it.

    Rows with a borough are the evidence, whatever its letter case. The zip code
    decides before the position, which counts by cells of 0.001 degrees.
    """
    rows = with_rounded_position(staging).select(
        "collision_id",
        F.upper("borough").alias("_known"),
        F.when(F.col("zip_code") != spec.MISSING_ZIP, F.col("zip_code")).alias("_zip"),
        cell_number(1000).alias("_cell"),
    )
    evidence = rows.where(F.col("_known") != spec.MISSING_TEXT)
    return (
        rows.where(F.col("_known") == spec.MISSING_TEXT)
        .join(_most_frequent_borough(evidence, "_zip", "_by_zip"), "_zip", "left")
        .join(_most_frequent_borough(evidence, "_cell", "_by_cell"), "_cell", "left")
        .select(
            "collision_id",
            F.coalesce("_by_zip", "_by_cell").alias("borough"),
            F.when(F.col("_by_zip").isNotNull(), "zip").when(F.col("_by_cell").isNotNull(), "position").otherwise("none").alias("source"),
        )
    )


# A follow-on accident happens at most so long after, and at most so many millionths of a degree from, an earlier one.
FOLLOW_MINUTES = 120
FOLLOW_DISTANCE = 10_000

# Cells and time slots in which accidents meet; wider ones need fewer entries, but compare more pairs.
WIDE = 2 * FOLLOW_DISTANCE
LONG = 2 * FOLLOW_MINUTES


def _steps(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(width))


def _reached(c: str, back: int, ahead: int, width: int) -> Column:
    return F.explode(F.sequence(_steps(F.col(c) - back, width), _steps(F.col(c) + ahead, width)))


def reached_cells(events: DataFrame) -> DataFrame:
    """``events`` once per cell (``y``, ``x``) and time slot (``t``) in which an accident can follow."""
    events = events.withColumn("y", _reached("_lat", FOLLOW_DISTANCE, FOLLOW_DISTANCE, WIDE))
    events = events.withColumn("x", _reached("_lon", FOLLOW_DISTANCE, FOLLOW_DISTANCE, WIDE))
    return events.withColumn("t", _reached("_minute", -1, FOLLOW_MINUTES, LONG))


def follow_on_crashes(staging: DataFrame) -> DataFrame:
    """Accidents within two hours after and 0.01 degrees of an earlier one.

    Accidents at the same place and minute are one event with a count. Events meet by
    map cell and time slot: an earlier event is entered wherever it can be followed, a
    later one only where it is. So each pair meets once.
    """
    minute = F.unix_date("crash_date") * 1440 + F.substring("crash_time", 1, 2).cast("int") * 60 + F.substring("crash_time", 4, 2).cast("int")
    millionths = [(F.col(c) * 1_000_000).cast("bigint").alias(n) for c, n in (("_lat", "lat"), ("_lon", "lon"))]
    crashes = with_rounded_position(staging).where(F.col("coordinate_id").isNotNull()).select("collision_id", minute.alias("minute"), *millionths)
    event = ["lat", "lon", "minute"]
    events = materialize(crashes.groupBy(*event).agg(F.count(F.lit(1)).alias("n"), F.min("collision_id").alias("first")), "events")

    earlier = reached_cells(events.select(*[F.col(c).alias(f"_{c}") for c in event], "n", "first"))
    later = events.select(*event, _steps(F.col("lat"), WIDE).alias("y"), _steps(F.col("lon"), WIDE).alias("x"), _steps(F.col("minute"), LONG).alias("t"))
    near = (
        (F.col("minute") - F.col("_minute")).between(1, FOLLOW_MINUTES)
        & (F.abs(F.col("lat") - F.col("_lat")) <= FOLLOW_DISTANCE)
        & (F.abs(F.col("lon") - F.col("_lon")) <= FOLLOW_DISTANCE)
    )
    followed = later.join(earlier, ["y", "x", "t"]).where(near).groupBy(*event).agg(
        F.sum("n").alias("earlier"), F.max(F.struct("_minute", (-F.col("first")).alias("id"))).alias("latest")
    )
    return crashes.join(followed, event).select(
        "collision_id", "earlier", (-F.col("latest.id")).alias("previous_id"), (F.col("minute") - F.col("latest._minute")).cast("int").alias("minutes")
    )
