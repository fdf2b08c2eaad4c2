"""Dashboard reports over the star.

Label dimensions and the time dimension are small and AQE turns their joins
into broadcasts at run time when their measured size allows; nothing here
broadcasts data whose size grows unchecked with the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collistar.functions import half_up_percent
from collistar.operators.facts import FACTOR_KEYS, VEHICLE_KEYS
from collistar.operators.joins import any_slot_pairs

GRAINS = ("hour", "day", "month", "year")

# Default time range of the dashboard's time picker.
DEFAULT_FROM = dt.datetime(2011, 4, 30, 0, 0, 0)
DEFAULT_TO = dt.datetime(2026, 4, 28, 0, 0, 0)


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def calendar_bucket(grain: str) -> Column:
    """The start of the hour, day, month or year holding the time row, as timestamp_ntz."""
    _check_grain(grain)
    one = F.lit(1)
    month = F.col("month") if grain in ("hour", "day", "month") else one
    day = F.col("day") if grain in ("hour", "day") else one
    hour = F.col("hour") if grain == "hour" else F.lit(0)
    return F.make_timestamp_ntz(F.col("year"), month, day, hour, F.lit(0), F.lit(0))


def casualties_over_time(fact: DataFrame, time: DataFrame, grain: str = "year") -> DataFrame:
    """Victims, injured and killed per calendar bucket, newest first."""
    rows = fact.select("timestamp_id", "n_victims", "n_injured", "n_killed").join(time, "timestamp_id")
    return (
        rows.groupBy(calendar_bucket(grain).alias("time"))
        .agg(
            F.sum("n_victims").cast("bigint").alias("victims"),
            F.sum("n_injured").cast("bigint").alias("injured"),
            F.sum("n_killed").cast("bigint").alias("killed"),
        )
        .orderBy(F.col("time").desc())
    )


def hour_key(moment: dt.datetime | dt.date) -> int:
    """The timestamp_id of the hour that holds ``moment``."""
    return int(moment.strftime("%Y%m%d%H"))


def accidents_by_time_unit(
    fact: DataFrame,
    time: DataFrame,
    grain: str = "year",
    start: dt.datetime = DEFAULT_FROM,
    end: dt.datetime = DEFAULT_TO,
) -> DataFrame:
    """Accident counts per hour of day, day of month, month or year within [start, end]."""
    _check_grain(grain)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    hours = fact.select("timestamp_id").where(F.col("timestamp_id").between(hour_key(start), hour_key(end)))
    rows = hours.join(time.where(F.col("date_obj").between(lo, hi)), "timestamp_id")
    return (
        rows.groupBy(F.col(grain).cast("int").alias("time_unit"))
        .agg(F.count(F.lit(1)).alias("accidents_count"))
        .orderBy("time_unit")
    )


def vehicle_type_share(fact: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Accidents per vehicle type over all slots, with its share of all pairs.

    The total is summed over the grouped result (one row per type), not by a
    second pass over the fact.
    """
    pairs = any_slot_pairs(fact, VEHICLE_KEYS, "vehicle_id", [])
    counts = pairs.join(vehicles, "vehicle_id").groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    return (
        counts.withColumn("_total", F.sum("count").over(everything))
        .select("vehicle_type", "count", half_up_percent("count", "_total").alias("percent"))
        .orderBy(F.col("count").desc(), F.col("vehicle_type").asc())
    )


def top_vehicle_types(fact: DataFrame, vehicles: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of :func:`vehicle_type_share`; shares stay relative to all pairs."""
    return vehicle_type_share(fact, vehicles).limit(k)


def casualties_by_factor(fact: DataFrame, factors: DataFrame) -> DataFrame:
    """Injured and killed per factor over all slots; each accident counts once per label."""
    pairs = any_slot_pairs(fact, FACTOR_KEYS, "contributing_factor_id", ["n_injured", "n_killed"])
    return (
        pairs.join(factors, "contributing_factor_id")
        .groupBy("contributing_factor")
        .agg(F.sum("n_injured").cast("bigint").alias("injured"), F.sum("n_killed").cast("bigint").alias("killed"))
    )


def primary_factor_frequency(fact: DataFrame, factors: DataFrame) -> DataFrame:
    """Accidents per first factor, most frequent first."""
    return (
        fact.where(F.col("contributing_factor1_id").isNotNull())
        .join(factors, F.col("contributing_factor1_id") == F.col("contributing_factor_id"))
        .groupBy("contributing_factor")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col("contributing_factor").asc())
    )


def heatmap_window(as_of: dt.date, full_month: bool = False) -> tuple[Column, Column]:
    """[first day of the month before ``as_of``'s month, its last day at 00:00].

    With ``full_month`` the upper bound is exclusive at the next month's start.
    """
    first = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -1)
    lo = first.cast("timestamp_ntz")
    if full_month:
        return lo, F.add_months(first, 1).cast("timestamp_ntz")
    return lo, F.last_day(first).cast("timestamp_ntz")


def location_heatmap(
    fact: DataFrame, time: DataFrame, coordinates: DataFrame, as_of: dt.date, full_month: bool = False
) -> DataFrame:
    """Accidents per exact rounded coordinate pair in the month before ``as_of``.

    By default crashes after 00:00 on the month's last day are left out, as the
    dashboard's bounds do; ``full_month=True`` counts the whole month.
    """
    lo, hi = heatmap_window(as_of, full_month)
    in_range = F.col("date_obj") >= lo
    in_range = in_range & ((F.col("date_obj") < hi) if full_month else (F.col("date_obj") <= hi))
    last_day = as_of.replace(day=1) - dt.timedelta(days=1)
    in_month = F.col("timestamp_id").between(hour_key(last_day.replace(day=1)), hour_key(last_day) + 23)
    rows = (
        fact.where(F.col("coordinate_id").isNotNull() & in_month)
        .select("timestamp_id", "coordinate_id")
        .join(time.where(in_range), "timestamp_id")
        .join(coordinates.withColumnRenamed("coordinates_id", "coordinate_id"), "coordinate_id")
    )
    return rows.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("number_of_accidents"))


def casualties_by_street(fact: DataFrame, address: DataFrame) -> DataFrame:
    """Injured and killed per on-street (blank excluded), worst first."""
    rows = fact.select("address_id", "n_injured", "n_killed").join(
        address.where(F.col("on_street_name") != F.lit("")), "address_id"
    )
    return (
        rows.groupBy(F.col("on_street_name").alias("on_street"))
        .agg(F.sum("n_injured").cast("bigint").alias("injured"), F.sum("n_killed").cast("bigint").alias("killed"))
        .orderBy(F.col("injured").desc(), F.col("killed").desc(), F.col("on_street").asc())
    )


def casualties_by_borough(fact: DataFrame, address: DataFrame) -> DataFrame:
    """Injured and killed per borough, the blank borough included, worst first."""
    rows = fact.select("address_id", "n_injured", "n_killed").join(address, "address_id")
    return (
        rows.groupBy("borough")
        .agg(F.sum("n_injured").cast("bigint").alias("injured"), F.sum("n_killed").cast("bigint").alias("killed"))
        .orderBy(F.col("injured").desc(), F.col("killed").desc(), F.col("borough").asc())
    )


def killed_per_year(fact: DataFrame, time: DataFrame, years: int = 50) -> DataFrame:
    """Deaths per crash year, earliest first, at most ``years`` rows."""
    rows = fact.select("timestamp_id", "n_killed").join(time, "timestamp_id")
    return (
        rows.groupBy("year")
        .agg(F.sum("n_killed").cast("bigint").alias("killed"))
        .orderBy("year")
        .limit(years)
    )


def fact_preview(fact: DataFrame, time: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` facts with the smallest collision ids, with measures and date parts."""
    first = fact.select("collision_id", "n_vehicles", "n_victims", "n_injured", "n_killed", "timestamp_id").orderBy(
        "collision_id"
    ).limit(n)
    return (
        first.join(time, "timestamp_id")
        .select(
            "collision_id", "n_vehicles", "n_victims", "n_injured", "n_killed",
            "timestamp_id", "hour", "day", "month", "year",
        )
        .orderBy("collision_id")
    )
