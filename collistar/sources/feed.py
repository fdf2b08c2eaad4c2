"""Collision records read in ranges of their id.

The feed is stored once as pages, a folder per half-open id range
``[b, b + width)``. A read names a lower bound; Spark then lists only the folders
of the ranges from there on, and pushes the column list and the source-side
filter into each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collistar import spec
from collistar.functions import parse_long
from collistar.operators.cleaning import informative_slots_predicate, source_projection, valid_coordinates_predicate
from collistar.sources.raw import RAW_SCHEMA

RANGE_WIDTH = 30_000
RANGE = "id_range"


def write_pages(raw: DataFrame, path: str, width: int = RANGE_WIDTH) -> None:
    """Store the records that have an integer id; ``id_range`` is the range's number, from the ids' zero."""
    number = F.floor(parse_long("collision_id").cast("decimal(20,0)") / F.lit(width))  # exact for ids of any size
    paged = raw.withColumn(RANGE, number.cast("bigint")).where(F.col(RANGE).isNotNull())
    paged.repartition(RANGE).write.partitionBy(RANGE).parquet(path)


def read_ranges(spark: SparkSession, path: str, lower: int = 0, width: int = RANGE_WIDTH) -> DataFrame:
    """Stored records with an id of at least ``lower`` that pass the source filter, under the staging names."""
    pages = spark.read.schema(f"{RAW_SCHEMA.toDDL()}, {RANGE} BIGINT").parquet(path)
    wanted = (F.col(RANGE) >= lower // width) & (parse_long("collision_id") >= lower)
    return source_projection(pages.where(wanted & informative_slots_predicate() & valid_coordinates_predicate()))
