"""OLAP cubes over the star.

Each cube first aggregates at its finest grain (partial aggregation on the map
side, one shuffle), then expands that small result into the grouping sets.
The grand total is taken from a global aggregate, so an empty input still gives
one total row with count 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT = "number_of_accidents"


def cube_counts(rows: DataFrame, dims: Sequence[str], order: Sequence[Column], amount: Column | None = None) -> DataFrame:
    """Counts of ``rows`` (or sums of ``amount``) for every subset of ``dims``; a column outside a set is null."""
    dims = list(dims)
    finest = rows.groupBy(*dims).agg((F.count(F.lit(1)) if amount is None else F.sum(amount)).alias("_n"))
    full = (1 << len(dims)) - 1
    subtotals = (
        finest.cube(*dims)
        .agg(F.sum("_n").alias(COUNT), F.grouping_id().alias("_gid"))
        .where(F.col("_gid") != full)
        .drop("_gid")
    )
    types = dict(finest.dtypes)
    total = finest.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(COUNT)).select(
        *[F.lit(None).cast(types[d]).alias(d) for d in dims], COUNT
    )
    cells = subtotals.unionByName(total).select(*dims, F.col(COUNT).cast("bigint").alias(COUNT))
    return cells.orderBy(*order) if order else cells


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def cube_time_borough(fact: DataFrame, time: DataFrame, address: DataFrame) -> DataFrame:
    """Counts by year, month and borough with all 8 subtotal levels."""
    rows = fact.select("timestamp_id", "address_id").join(time, "timestamp_id").join(address, "address_id")
    return cube_counts(
        rows.select("year", "month", "borough"),
        ["year", "month", "borough"],
        [_desc("year"), _desc("month"), _desc("borough")],
    )


def cube_vehicle_factor(fact: DataFrame, vehicles: DataFrame, factors: DataFrame) -> DataFrame:
    """Counts by first vehicle type and first factor with all 4 subtotal levels."""
    rows = (
        fact.where(F.col("vehicle1_id").isNotNull() & F.col("contributing_factor1_id").isNotNull())
        .join(vehicles, F.col("vehicle1_id") == F.col("vehicle_id"))
        .join(factors, F.col("contributing_factor1_id") == F.col("contributing_factor_id"))
    )
    return cube_counts(
        rows.select("vehicle_type", "contributing_factor"),
        ["vehicle_type", "contributing_factor"],
        [_asc("contributing_factor"), F.col(COUNT).desc(), _desc("vehicle_type")],
    )


def cube_factor_borough(fact: DataFrame, factors: DataFrame, address: DataFrame) -> DataFrame:
    """Counts by first factor and borough with all 4 subtotal levels."""
    rows = (
        fact.where(F.col("contributing_factor1_id").isNotNull())
        .join(factors, F.col("contributing_factor1_id") == F.col("contributing_factor_id"))
        .join(address, "address_id")
    )
    return cube_counts(
        rows.select("contributing_factor", "borough"),
        ["contributing_factor", "borough"],
        [_desc("contributing_factor"), _desc("borough"), F.col(COUNT).asc()],
    )


def cube_time_vehicle(fact: DataFrame, time: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Counts by year, month, day, hour and first vehicle type, all 32 levels."""
    rows = (
        fact.where(F.col("vehicle1_id").isNotNull())
        .join(time, "timestamp_id")
        .join(vehicles, F.col("vehicle1_id") == F.col("vehicle_id"))
    )
    dims = ["year", "month", "day", "hour", "vehicle_type"]
    return cube_counts(
        rows.select(*dims),
        dims,
        [_desc("year"), _desc("month"), _desc("day"), _desc("hour"), _desc("vehicle_type"), F.col(COUNT).desc()],
    )
