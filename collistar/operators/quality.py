"""Table statistics and the warehouse's key and length rules as data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar import spec
from collistar.operators.corrections import GROUP
from collistar.operators.facts import SLOT_KEYS


def table_stats(staging: DataFrame, key: str = "collision_id") -> DataFrame:
    """Row count, rows with a key, and the highest key (null when empty)."""
    return staging.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(key).alias("id_count"),
        F.max(key).cast("bigint").alias("max_id"),
    )


def foreign_key_check(fact: DataFrame, time: DataFrame, address: DataFrame, coordinates: DataFrame, labels: DataFrame) -> DataFrame:
    """Per key column of the fact how many rows have a key there, and how many of these point to no dimension row.

    All thirteen columns go through one join: each distinct key is counted first, so
    a key that many facts share is looked up once.
    """
    tables = {"time": time.select(F.col("timestamp_id")), "address": address.select("address_id"), "coordinates": coordinates.select("coordinates_id")}
    tables |= {g: labels.where(F.col(GROUP) == g).select("label_id") for g in SLOT_KEYS}
    columns = {"timestamp_id": "time", "address_id": "address", "coordinate_id": "coordinates"}
    columns |= {key: g for g, keys in SLOT_KEYS.items() for key in keys}
    keys = F.array(*[F.struct(F.lit(c).alias("key_column"), F.lit(d).alias("dimension"), F.col(c).cast("string").alias("key")) for c, d in columns.items()])
    used = fact.select("collision_id", F.explode(F.filter(keys, lambda k: k["key"].isNotNull())).alias("k")).select("collision_id", "k.*")
    used = used.groupBy("key_column", "dimension", "key").agg(F.count(F.lit(1)).alias("n"), F.min("collision_id").alias("first"))
    known = [df.distinct().toDF("key").select(F.lit(d).alias("dimension"), F.col("key").cast("string").alias("key"), F.lit(True).alias("known")) for d, df in tables.items()]
    missing = F.col("known").isNull()
    found = used.join(reduce(DataFrame.unionByName, known), ["dimension", "key"], "left").groupBy("key_column").agg(
        F.sum("n").alias("facts"),
        F.sum(F.when(missing, F.col("n"))).alias("orphans"),
        F.count_if(missing).alias("missing_keys"),
        F.min(F.when(missing, F.col("first"))).alias("first_collision_id"),
    )
    every = fact.sparkSession.createDataFrame([(c,) for c in columns], "key_column string")
    return every.join(found, "key_column", "left").na.fill(0, ["facts", "orphans", "missing_keys"])


def constraint_check(rows: DataFrame, text_columns=spec.TEXT_COLUMNS, limit: int = spec.MAX_TEXT_LENGTH) -> DataFrame:
    """Violations of the primary key and of the text length limit.

    ``rows`` are cleaned staging-shaped rows. 'duplicate_key': one row per key
    with more than one distinct row (amount = how many). 'too_long': one row per
    key and text column whose value exceeds ``limit`` characters (amount = the
    greatest length).
    """
    distinct_rows = rows.select(*spec.STAGING_COLUMNS).distinct()
    duplicates = (
        distinct_rows.groupBy("collision_id")
        .agg(F.count(F.lit(1)).alias("amount"))
        .where(F.col("amount") > 1)
        .select(
            F.lit("duplicate_key").alias("rule"),
            "collision_id",
            F.lit(None).cast("string").alias("column_name"),
            F.col("amount").cast("bigint"),
        )
    )
    lengths = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(c).alias("len")) for c in text_columns])
    too_long = (
        rows.select("collision_id", F.explode(F.filter(lengths, lambda e: e["len"] > limit)).alias("e"))
        .groupBy("collision_id", F.col("e.column_name").alias("column_name"))
        .agg(F.max("e.len").cast("bigint").alias("amount"))
        .select(F.lit("too_long").alias("rule"), "collision_id", "column_name", "amount")
    )
    return duplicates.unionByName(too_long)
