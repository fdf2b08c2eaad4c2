"""Star joins over the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.operators.facts import FACTOR_KEYS, VEHICLE_KEYS


def star_join(fact: DataFrame, time: DataFrame, address: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Facts with their time parts, borough and first vehicle type (inner joins)."""
    return (
        fact.where(F.col("vehicle1_id").isNotNull())
        .join(time, "timestamp_id")
        .join(address, "address_id")
        .join(vehicles, F.col("vehicle1_id") == F.col("vehicle_id"))
        .select("accident_id", "year", "month", "day", "hour", "borough", "vehicle_type")
    )


def any_slot_pairs(fact: DataFrame, keys: list[str], key_name: str, keep: list[str]) -> DataFrame:
    """One row per fact and distinct non-null key among ``keys``.

    Written as an explode and an equi-join instead of a five-way ``OR`` join,
    which Spark could only run as a nested loop.
    """
    distinct_keys = F.array_distinct(F.array_compact(F.array(*[F.col(k) for k in keys])))
    return fact.select(*keep, F.explode(distinct_keys).alias(key_name))


def any_slot_join(fact: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each accident paired once with every vehicle label in any of its five slots."""
    pairs = any_slot_pairs(fact, VEHICLE_KEYS, "vehicle_id", ["accident_id"])
    return pairs.join(vehicles, "vehicle_id").select("accident_id", "vehicle_id", "vehicle_type")


def any_factor_pairs(fact: DataFrame, factors: DataFrame, measures: list[str]) -> DataFrame:
    """Each fact paired once with every factor label in any of its five slots."""
    pairs = any_slot_pairs(fact, FACTOR_KEYS, "contributing_factor_id", measures)
    return pairs.join(factors, "contributing_factor_id")
