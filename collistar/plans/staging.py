"""Staging: current version of each record, source filters, cleaning, validation.

``stage_records`` first finds the collision ids that came more than once, and chooses
among their rows; the rest is lazy: narrow filters and projections, in which the rows
of all other ids stay in the tasks that read them.
``write_staging`` checks the key and publishes staging and rejects atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collistar import spec
from collistar.functions import parse_clock_time, parse_date_prefix, parse_long
from collistar.operators.cleaning import (
    informative_slots_predicate,
    normalized_columns,
    valid_coordinates_predicate,
)
from collistar.operators.versions import ID, Deliveries
from collistar.sources import tables

REJECT_COLUMNS = ["collision_id", "fetched_at", "crash_date", "crash_time", "reason"]


@dataclass
class Staged:
    """Lazy results of staging: rows (plus ``fetch_batch``) and refused rows."""

    rows: DataFrame
    rejects: DataFrame

    @property
    def staging(self) -> DataFrame:
        """Staged rows with exactly the staging columns."""
        return self.rows.select(*spec.STAGING_COLUMNS)


def stage_records(raw: DataFrame, by: Sequence[str] = (), materialize_versions: bool = False) -> Staged:
    """Choose versions, filter, clean and validate raw records.

    ``by`` adds grouping columns to the version choice (``fetch_batch`` chooses a
    version per sync run). Rows without an integer id stand alone and, if they
    pass the filters, are refused as 'bad_id'. Of a chosen version that passes
    the filters, an invalid crash date is 'bad_date' and then an invalid time
    'bad_time'. Differing rows tied on the newest fetch of an id are all refused
    as 'conflict', before any filter. With ``materialize_versions`` the chosen
    versions are written once, so writing staging, checking its key and
    writing rejects do not repeat the version choice.
    """
    by = list(by)
    extra = [c for c in by if c != spec.FETCH_BATCH]
    keep = informative_slots_predicate() & valid_coordinates_predicate()
    deliveries = Deliveries(raw, by)
    chosen = deliveries.chosen()
    if materialize_versions:
        chosen = tables.materialize(chosen, "versions")
    passed = chosen.where(~F.col("conflict")).where(keep)

    typed = normalized_columns()
    checked = passed.select(
        *extra,
        spec.FETCH_BATCH,
        spec.FETCHED_AT,
        F.col("collision_id").alias("_raw_id"),
        F.col("crash_date").alias("_raw_date"),
        F.col("crash_time").alias("_raw_time"),
        *[typed[c].alias(c) for c in spec.STAGING_COLUMNS],
    )
    rows = checked.where(F.col("crash_date").isNotNull() & F.col("crash_time").isNotNull()).select(
        *extra, spec.FETCH_BATCH, *spec.STAGING_COLUMNS
    )
    invalid = checked.where(F.col("crash_date").isNull() | F.col("crash_time").isNull()).select(
        *extra,
        spec.FETCH_BATCH,
        F.col("_raw_id").alias("collision_id"),
        spec.FETCHED_AT,
        F.col("_raw_date").alias("crash_date"),
        F.col("_raw_time").alias("crash_time"),
        F.when(F.col("crash_date").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_time")).alias("reason"),
    )
    no_id = (
        raw.where(parse_long("collision_id").isNull())
        .where(keep)
        .distinct()
        .select(*extra, spec.FETCH_BATCH, "collision_id", spec.FETCHED_AT, "crash_date", "crash_time", F.lit("bad_id").alias("reason"))
    )
    conflicts = deliveries.conflicts().select(
        *extra, spec.FETCH_BATCH, "collision_id", spec.FETCHED_AT, "crash_date", "crash_time", F.lit("conflict").alias("reason")
    )
    rejects = no_id.unionByName(invalid).unionByName(conflicts)
    return Staged(rows=rows, rejects=rejects)


def row_digest() -> list[Column]:
    """128 bits of a staged row; NaN equals NaN, and null equals null."""
    columns = [F.col(c) for c in spec.STAGING_COLUMNS]
    columns += [c.isNull() for c in columns]
    return [F.xxhash64(*columns).alias("_d1"), F.xxhash64(F.lit("again"), *columns).alias("_d2")]


def raw_digest() -> list[Column]:
    """128 bits of a raw record with its run and fetch time."""
    columns = [F.struct(F.col(c).isNull(), F.col(c)) for c in spec.RAW_COLUMNS]
    return [F.xxhash64(*columns).alias("_d0"), F.xxhash64(F.lit("again"), *columns).alias("_d1")]


def duplicate_keys(df: DataFrame, key: str = "collision_id") -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, key: str = "collision_id") -> None:
    """Fail before an append when ``df`` repeats a key."""
    dup = duplicate_keys(df, key).limit(1).collect()
    if dup:
        raise ValueError(f"repeated {key} {dup[0][key]} in the rows to append")


STAGING_SCHEMA = T.StructType(
    [
        T.StructField(c, t)
        for c, t in [
            ("crash_date", T.DateType()),
            ("crash_time", T.StringType()),
            ("borough", T.StringType()),
            ("zip_code", T.IntegerType()),
            ("latitude", T.DoubleType()),
            ("longitude", T.DoubleType()),
        ]
    ]
    + [T.StructField(c, T.StringType()) for c in spec.STREETS]
    + [T.StructField(c, T.IntegerType()) for c in spec.COUNTS]
    + [T.StructField(c, T.StringType()) for c in spec.FACTOR_SLOTS]
    + [T.StructField("collision_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in spec.VEHICLE_SLOTS]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("collision_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("crash_date", T.StringType()),
        T.StructField("crash_time", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def write_staging(staged: Staged, staging_path: str, rejects_path: str, batch: str = "0") -> None:
    """Publish the rejects and the staging rows as one batch each; rows that repeat an id are refused as a whole."""
    tables.publish_batch(staged.staging, staging_path, batch, check=assert_unique)
    tables.publish_batch(staged.rejects.select(*REJECT_COLUMNS), rejects_path, batch)


def read_staging(spark, staging_path: str) -> DataFrame:
    return tables.read_batches(spark, staging_path, STAGING_SCHEMA)


def read_rejects(spark, rejects_path: str) -> DataFrame:
    return tables.read_batches(spark, rejects_path, REJECT_SCHEMA)


def typed_sql(id_expr: str = "id") -> str:
    """DuckDB select list typing raw fields into the staging columns."""
    from collistar.functions import duckdb_text as d

    typed = []
    for c in spec.STAGING_COLUMNS:
        raw = spec.RAW_NAME.get(c, c)
        if c == "crash_date":
            e = d.parse_date_prefix(raw)
        elif c == "crash_time":
            e = d.parse_clock_time(raw)
        elif c == "collision_id":
            e = id_expr
        elif c == "zip_code":
            e = d.parse_int(raw, "-1")
        elif c in spec.COUNTS:
            e = d.parse_int(raw, "0")
        elif c in ("latitude", "longitude"):
            e = d.parse_double(raw, "0.0")
        else:
            e = d.clean(raw)
        typed.append(f"{e} AS {c}")
    return ", ".join(typed)


def source_filter_sql() -> str:
    """DuckDB predicate of the two source-side filters on raw fields."""
    from collistar.functions import duckdb_text as d

    factor_ok = " OR ".join(f"coalesce({c} <> 'Unspecified', false)" for c in spec.FACTOR_SLOTS)
    vehicle_ok = " OR ".join(f"coalesce({spec.RAW_NAME.get(c, c)} <> 'UNKNOWN', false)" for c in spec.VEHICLE_SLOTS)
    coords_ok = (
        f"coalesce({d.parse_double('latitude', None)} <> 0 AND {d.parse_double('longitude', None)} <> 0, false)"
    )
    return f"({factor_ok}) AND ({vehicle_ok}) AND {coords_ok}"


def _staging_sql(prefix: str = "", per_run: bool = False) -> str:
    """DuckDB CTEs ``chosen`` (newest version per id, no conflicts) and ``staging``.

    With ``per_run`` the version is chosen per id and sync run; CTE names get ``prefix``.
    """
    from collistar.functions import duckdb_text as d

    p = prefix
    key = "id, fetch_batch" if per_run else "id"
    on = f"{p}raw.id = {p}newest.id AND {p}raw.fetched_at = {p}newest.ts" + (
        f" AND {p}raw.fetch_batch = {p}newest.fetch_batch" if per_run else ""
    )
    fields = ", ".join(spec.SOURCE_FIELDS)
    distinct_on = f"{p}tied.id, {p}tied.fetch_batch" if per_run else f"{p}tied.id"
    return f"""
{p}raw AS (SELECT *, {d.parse_long('collision_id')} AS id FROM crash_records),
{p}newest AS (SELECT {key}, max(fetched_at) AS ts FROM {p}raw WHERE id IS NOT NULL GROUP BY {key}),
{p}tied AS (SELECT DISTINCT {p}raw.* FROM {p}raw JOIN {p}newest ON {on}),
{p}versions AS (SELECT {key}, count(*) AS n FROM (SELECT DISTINCT {key}, {fields} FROM {p}tied) GROUP BY {key}),
{p}chosen AS (SELECT DISTINCT ON ({distinct_on}) {p}tied.* FROM {p}tied JOIN {p}versions USING ({key})
           WHERE {p}versions.n = 1 ORDER BY {distinct_on}, {p}tied.fetch_batch DESC),
{p}kept AS (SELECT * FROM {p}chosen WHERE {source_filter_sql()}),
{p}typed AS (SELECT fetch_batch, collision_id AS raw_id, crash_date AS raw_date, crash_time AS raw_time, fetched_at,
          {typed_sql()} FROM {p}kept),
{p}staging AS (SELECT * FROM {p}typed WHERE crash_date IS NOT NULL AND crash_time IS NOT NULL)"""


# DuckDB CTEs over ``crash_records``: ``chosen`` and ``staging`` (plus ``fetch_batch``).
STAGING_SQL = _staging_sql()

# The same CTEs with the version chosen per sync run, named ``run_*``.
RUN_STAGING_SQL = _staging_sql("run_", per_run=True)

STAGE_CRASH_RECORDS_SQL = f"WITH {STAGING_SQL} SELECT {', '.join(spec.STAGING_COLUMNS)} FROM staging"


__all__ = [
    "ID",
    "REJECT_COLUMNS",
    "STAGING_SCHEMA",
    "Staged",
    "assert_unique",
    "duplicate_keys",
    "read_rejects",
    "read_staging",
    "stage_records",
    "write_staging",
    "parse_clock_time",
    "parse_date_prefix",
]
