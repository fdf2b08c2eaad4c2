"""Version choice over a feed that re-delivers records.

A record may arrive twice (an exact repeat) or be sent again in a later run with
edited values. The newest fetch is the current version. Two differing rows with
the same newest ``fetched_at`` are a conflict that no version choice resolves.

Most ids arrive once, so ids are counted first, and only the rows of repeated ids
are brought together; all others stay where they are read. Repeated ids take one
aggregation with map-side partial aggregation, so a hot id never lands whole in one
task: per id we keep the newest row and the smallest digest of the newest rows, and
the id is in conflict exactly when that is not the digest of the row kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collistar import spec
from collistar.functions import parse_long
from collistar.sources.tables import BROADCAST_KEYS, materialize

ID = "id"


def with_parsed_id(raw: DataFrame, name: str = ID) -> DataFrame:
    """Add the collision_id parsed as an integer after trimming (null otherwise)."""
    return raw.withColumn(name, parse_long("collision_id"))


def zoneless_micros(name: str) -> Column:
    """A zoneless timestamp as microseconds since 1970, whatever the session's time zone."""
    days = F.unix_date(F.col(name).cast("date")).cast("bigint")
    seconds = days * 86_400 + F.hour(name) * 3_600 + F.minute(name) * 60
    return seconds * 1_000_000 + (F.expr(f"extract(SECOND FROM {name})") * 1_000_000).cast("bigint")


def version_extremes() -> list[Column]:
    """Aggregates per id: the newest row (``hi``), and the smallest digest among the newest (``lo``).

    The id is in conflict exactly when the two digests differ. Only ``hi`` carries
    the row itself through the shuffle.
    """
    fields = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in spec.SOURCE_FIELDS]
    digest = F.struct(F.xxhash64(*fields), F.xxhash64(F.lit("again"), *fields))
    row = F.struct(*[F.col(c) for c in spec.SOURCE_FIELDS])
    return [
        F.max(F.struct(F.col(spec.FETCHED_AT).alias("ts"), digest.alias("digest"), F.col(spec.FETCH_BATCH).alias("batch"), row.alias("row"))).alias("hi"),
        F.min(F.struct((-zoneless_micros(spec.FETCHED_AT)).alias("ts"), digest.alias("digest"))).alias("lo"),
    ]


def repeated_keys(rows: DataFrame, keys: Sequence[str], *aggregates: Column, limit: int = BROADCAST_KEYS) -> DataFrame | None:
    """The ``keys`` that several rows share, with ``aggregates`` over those rows; None if there are none.

    Only the columns that are named here are shuffled. The result is written once, and
    broadcast in joins as long as it has at most ``limit`` rows.
    """
    several = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *aggregates).where("_rows > 1").drop("_rows")
    several = materialize(several.toDF(*[f"_key{i}" for i in range(len(keys))], *several.columns[len(keys):]), "repeated")
    found = several.count()
    if found == 0:
        return None
    return F.broadcast(several) if found <= limit else several


def has_key(keys: Sequence[str]) -> Column:
    """Joins rows with :func:`repeated_keys`; a null key equals another one."""
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    return reduce(and_, same)


class Deliveries:
    """The rows of a feed that have an integer id, apart by whether their id (and ``by`` columns) came once.

    ``once`` are the rows of ids with a single row, ``tied`` those of repeated ids that
    have the newest fetch time of their id.
    """

    def __init__(self, raw: DataFrame, by: Sequence[str] = (), limit: int = BROADCAST_KEYS):
        self.by = list(by)
        keys = [*self.by, ID]
        rows = with_parsed_id(raw).where(F.col(ID).isNotNull())
        several = repeated_keys(rows, keys, F.max(spec.FETCHED_AT).alias("_newest"), limit=limit)
        self.once, self.tied = rows, None
        if several is not None:
            self.once = rows.join(several, has_key(keys), "left_anti")
            newest = rows.join(several, has_key(keys)).where(F.col(spec.FETCHED_AT).eqNullSafe(F.col("_newest")))
            self.tied = materialize(newest.select(rows.columns), "tied")

    def chosen(self) -> DataFrame:
        """One row per id, see :func:`choose_versions`."""
        extra = [c for c in self.by if c != spec.FETCH_BATCH]
        columns = [*extra, ID, spec.FETCH_BATCH, spec.FETCHED_AT, *spec.SOURCE_FIELDS]
        once = self.once.select(*columns, F.lit(False).alias("conflict"))
        if self.tied is None:
            return once
        newest = self.tied.groupBy(*self.by, ID).agg(*version_extremes())
        return once.unionByName(newest.select(
            *extra,
            ID,
            F.col("hi.batch").alias(spec.FETCH_BATCH),
            F.col("hi.ts").alias(spec.FETCHED_AT),
            *[F.col(f"hi.row.{c}").alias(c) for c in spec.SOURCE_FIELDS],
            (F.col("hi.digest") != F.col("lo.digest")).alias("conflict"),
        ))

    def conflicts(self) -> DataFrame:
        """Distinct raw rows tied on the newest fetch time of an id whose newest rows differ."""
        extra = [c for c in self.by if c != spec.FETCH_BATCH]
        tied = self.once.where(F.lit(False)) if self.tied is None else self.tied
        keys = [*self.by, ID]
        differing = tied.groupBy(*keys).agg(*version_extremes()).where(F.col("hi.digest") != F.col("lo.digest"))
        differing = differing.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
        return tied.join(differing, has_key(keys), "left_semi").select(*extra, ID, *spec.RAW_COLUMNS).distinct()


def choose_versions(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per parsed id (and ``by`` columns): the newest version and a conflict flag.

    Rows whose collision_id is not an integer are left out; callers treat them as
    standing alone. Output columns: ``by``, id, fetch_batch, fetched_at, the 28
    source fields of the chosen row, and ``conflict``.
    """
    return Deliveries(raw, by).chosen()


def latest_versions(raw: DataFrame) -> DataFrame:
    """The source's current state: the newest delivered row of each integer id.

    Exact repeats count once; an id whose newest rows differ is left out.
    """
    return choose_versions(raw).where(~F.col("conflict")).select(ID, *spec.RAW_COLUMNS)


def record_edit_history(raw: DataFrame) -> DataFrame:
    """Ids delivered in two or more distinct versions, with the fields that changed.

    First exact repeats collapse per (id, 28 fields), then one aggregation per id
    counts versions and, per field, compares min and max and null presence, so no
    distinct aggregate or per-id collection is needed.
    """
    versions = (
        with_parsed_id(raw)
        .where(F.col(ID).isNotNull())
        .groupBy(ID, *spec.SOURCE_FIELDS)
        .agg(F.min(spec.FETCH_BATCH).alias("lo_batch"), F.max(spec.FETCH_BATCH).alias("hi_batch"))
    )
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.min("lo_batch").alias("first_batch"),
        F.max("hi_batch").alias("last_batch"),
    ]
    for i, c in enumerate(spec.SOURCE_FIELDS):
        aggs += [
            F.min(c).alias(f"mn{i}"),
            F.max(c).alias(f"mx{i}"),
            F.count(c).alias(f"nn{i}"),
        ]
    per_id = versions.groupBy(ID).agg(*aggs).where(F.col("versions") >= 2)
    changed = []
    for i, c in enumerate(spec.SOURCE_FIELDS):
        differs = (F.col(f"mn{i}") != F.col(f"mx{i}")) | (
            (F.col(f"nn{i}") > 0) & (F.col(f"nn{i}") < F.col("versions"))
        )
        changed.append(F.when(differs, F.lit(c)))
    return per_id.select(
        F.col(ID).alias("collision_id"),
        F.col("versions").cast("int").alias("versions"),
        F.col("first_batch").cast("int").alias("first_batch"),
        F.col("last_batch").cast("int").alias("last_batch"),
        F.array_sort(F.array_compact(F.array(*changed))).alias("changed_fields"),
    )
