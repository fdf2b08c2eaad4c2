"""Raw feed records with an all-string schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from collistar import spec

RAW_SCHEMA = T.StructType(
    [
        T.StructField(spec.FETCH_BATCH, T.IntegerType()),
        T.StructField(spec.FETCHED_AT, T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in spec.SOURCE_FIELDS]
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw collision records: run number, fetch time and the 28 fields as text."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved feed pages (JSON lines) as raw records; absent keys read as null."""
    return spark.read.schema(RAW_SCHEMA).json(path)
