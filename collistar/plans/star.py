"""The star schema: label, time, address and coordinate dimensions and the fact.

Every part of a star is worked out when it is first used. ``write_star`` publishes the dimensions before the
fact, each through an atomic rename, and the fact append skips facts already
present, so a load that stopped part way can simply be run again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collistar import spec
from collistar.operators.corrections import (
    GROUP,
    apply_corrections,
    label_dimension_by_spelling,
    pending_corrections,
    refresh_corrections,
    slot_vocabulary,
)
from collistar.operators.dimensions import address_dimension, coordinate_dimension, time_dimension
from collistar.operators.facts import fact_build, fact_measures, fact_rows
from collistar.operators.keys import consecutive_keys
from collistar.sources import tables


class Star:
    """Dimensions and fact of one load, each worked out when it is first asked for.

    So a report that names no label pays for no label numbering and no lookup.
    ``corrections`` is the merged long-form table or a function that makes it.
    """

    def __init__(self, staging: DataFrame, corrections: DataFrame | Callable[[], DataFrame], labels: DataFrame | None = None):
        self.staging = staging
        self._corrections = corrections
        self._labels = labels

    @cached_property
    def corrections(self) -> DataFrame:
        return self._corrections() if callable(self._corrections) else self._corrections

    @cached_property
    def labels(self) -> DataFrame:
        """``slot_group``, ``label`` and ``label_id``; numbered from 1 by smallest spelling unless given."""
        return self._labels if self._labels is not None else label_dimension_by_spelling(self.corrections)

    @cached_property
    def key_map(self) -> DataFrame:
        """``slot_group``, ``original`` and ``label_id``."""
        return keys_from_labels(self.corrections, self.labels)

    @cached_property
    def time(self) -> DataFrame:
        return time_dimension(self.staging)

    @cached_property
    def address(self) -> DataFrame:
        return address_dimension(self.staging)

    @cached_property
    def coordinates(self) -> DataFrame:
        return coordinate_dimension(self.staging)

    @cached_property
    def measures(self) -> DataFrame:
        """Fact rows without accident_id and label keys."""
        return fact_measures(self.staging)

    @cached_property
    def facts(self) -> DataFrame:
        """Fact rows without accident_id."""
        return fact_rows(self.staging, self.key_map)

    @cached_property
    def fact(self) -> DataFrame:
        """The numbered fact (accident_id in collision_id order)."""
        return fact_build(self.staging, self.key_map)

    def facts_not_in(self, stored: DataFrame) -> DataFrame:
        """The rows of ``fact`` whose collision_id ``stored`` lacks.

        Only ids are numbered and compared; a fact is worked out once it is known to be missing.
        """
        numbers = consecutive_keys(self.staging.select("collision_id"), ["collision_id"], "accident_id")
        missing = numbers.join(stored.select("collision_id"), "collision_id", "left_anti")
        rows = self.staging.join(missing, "collision_id")
        return fact_rows(rows, self.key_map, keep=["accident_id"]).select(*spec.FACT_COLUMNS)

    def factor_dimension(self) -> DataFrame:
        return self.labels.where(F.col(GROUP) == "factor").select(
            F.col("label_id").alias("contributing_factor_id"), F.col("label").alias("contributing_factor")
        )

    def vehicle_dimension(self) -> DataFrame:
        return self.labels.where(F.col(GROUP) == "vehicle").select(
            F.col("label_id").alias("vehicle_id"), F.col("label").alias("vehicle_type")
        )


def keys_from_labels(corrections: DataFrame, labels: DataFrame) -> DataFrame:
    """Every original's label key, given the label dimension."""
    return apply_corrections(corrections).join(labels, [GROUP, "label"], "inner").select(
        GROUP, "original", "label_id"
    )


def build_star(staging: DataFrame, corrections: DataFrame, labels: DataFrame | None = None) -> Star:
    """The star of ``staging`` with the (already merged) long-form ``corrections``.

    Labels are numbered per group from 1 by their smallest (lower-cased
    original, original) unless a label dimension is given.
    """
    return Star(staging, corrections, labels)


def merged_corrections(staging: DataFrame, corrections: DataFrame) -> DataFrame:
    """The correction tables with the staging labels they lack, renumbered for review."""
    return refresh_corrections(corrections, slot_vocabulary(staging))


def load_star(staging: DataFrame, corrections: DataFrame) -> Star:
    """The star as the warehouse loads it: corrections merged first, then built.

    Label keys depend only on which lines exist, not on their line numbers, so
    the unseen labels are appended without renumbering the table.
    """

    def merged() -> DataFrame:
        pending = pending_corrections(corrections, slot_vocabulary(staging)).select(
            GROUP,
            F.lit(None).cast("bigint").alias("line_no"),
            "original",
            F.lit(None).cast("string").alias("corrected"),
        )
        # Written once (a correction table is small): label numbering and the key map
        # then read it instead of each re-deriving the staging vocabulary.
        return tables.materialize(corrections.select(GROUP, "line_no", "original", "corrected").unionByName(pending), "merged_corrections")

    return Star(staging, merged)


STAR_TABLES = ("dim_labels", "dim_timestamps", "dim_addresses", "dim_coordinates", "fact_accidents")


def write_dimensions(star: Star, root: str, batch: str = "0") -> None:
    """Publish the rows of the label, time, address and coordinate dimensions not yet stored."""
    spark = star.staging.sparkSession
    for name, dim, key in (
        ("dim_labels", star.labels.select(GROUP, "label_id", "label"), [GROUP, "label_id"]),
        ("dim_timestamps", star.time, ["timestamp_id"]),
        ("dim_addresses", star.address, ["address_id"]),
        ("dim_coordinates", star.coordinates, ["coordinates_id"]),
    ):
        path = f"{root}/{name}"
        stored = tables.read_batches(spark, path, dim.schema)
        new = dim.join(stored.select(*key), key, "left_anti") if tables.batch_names(spark, path) else dim
        tables.publish_batch(new, path, batch)


def append_facts(spark: SparkSession, star: Star, root: str, batch: str) -> DataFrame:
    """Append the facts whose collision_id is not yet in the fact table."""
    path = f"{root}/fact_accidents"
    written = len(tables.batch_names(spark, path))
    missing = star.facts_not_in(tables.read_batches(spark, path, star.staging.select("collision_id").schema)) if written else star.fact
    tables.publish_batch(missing, path, f"{batch}.{written}")
    return tables.read_batches(spark, path, missing.schema)


def write_star(spark: SparkSession, star: Star, root: str, batch: str = "0") -> DataFrame:
    """Dimensions first, then the fact; returns the fact table read back."""
    write_dimensions(star, root, batch)
    return append_facts(spark, star, root, batch)


def read_star_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return tables.read_batches(spark, f"{root}/{name}", schema)


def _star_sql() -> str:
    """DuckDB CTEs after ``staging``: ``corr``, ``slots``, ``vocab``, ``merged``,
    ``labels`` (g, label, label_id), ``keymap`` (g, original, label_id) and a wide
    ``fact`` carrying the fact columns plus its time parts and address fields."""
    slot_selects = " UNION ALL ".join(
        f"SELECT '{g}' AS g, {c} AS v FROM staging" for g, cols in spec.GROUPS.items() for c in cols
    )
    joins = []
    keys = []
    for g, cols, prefix in (("vehicle", spec.VEHICLE_SLOTS, "vehicle"), ("factor", spec.FACTOR_SLOTS, "contributing_factor")):
        for i, c in enumerate(cols, 1):
            a = f"k_{g[0]}{i}"
            joins.append(f"LEFT JOIN keymap {a} ON {a}.g = '{g}' AND {a}.original = s.{c}")
            keys.append(f"{a}.label_id AS {prefix}{i}_id")
    injured = " + ".join(f"s.{c}" for c in spec.INJURED)
    killed = " + ".join(f"s.{c}" for c in spec.KILLED)
    filled = " + ".join(f"(CASE WHEN s.{c} <> '' THEN 1 ELSE 0 END)" for c in spec.VEHICLE_SLOTS)
    copies = ", ".join(f"s.{c} AS n_{c[len('number_of_'):]}" for c in spec.COUNTS)
    address = " || ".join(
        f"CAST(length({e}) AS VARCHAR) || ':' || {e}"
        for e in ["s.borough", "CAST(s.zip_code AS VARCHAR)", "s.on_street_name", "s.cross_street_name", "s.off_street_name"]
    )
    return f"""
corr AS (SELECT 'factor' AS g, line_no, original, corrected FROM factor_corrections
         UNION ALL SELECT 'vehicle' AS g, line_no, original, corrected FROM vehicle_corrections),
slots AS ({slot_selects}),
vocab AS (SELECT DISTINCT g, v FROM slots WHERE v <> ''),
merged AS (SELECT g, line_no, original, corrected FROM corr
           UNION ALL SELECT g, NULL, v, NULL FROM vocab
           WHERE NOT EXISTS (SELECT 1 FROM corr WHERE corr.g = vocab.g AND corr.original = vocab.v)),
line_label AS (SELECT g, line_no, original,
               CASE WHEN corrected IS NULL OR corrected = '' THEN original ELSE corrected END AS label FROM merged
               WHERE coalesce(original, '') <> '' OR coalesce(corrected, '') <> ''),
label_first AS (SELECT g, label, lower(coalesce(original, '')) AS lo, coalesce(original, '') AS o, line_no AS ln,
                row_number() OVER (PARTITION BY g, label ORDER BY lower(coalesce(original, '')), coalesce(original, ''), line_no) AS rn
                FROM line_label),
labels AS (SELECT g, label, row_number() OVER (PARTITION BY g ORDER BY lo, o, ln) AS label_id
           FROM label_first WHERE rn = 1),
first_line AS (SELECT g, original, label,
               row_number() OVER (PARTITION BY g, original ORDER BY line_no NULLS LAST) AS rn FROM line_label),
keymap AS (SELECT f.g, f.original, l.label_id FROM first_line f JOIN labels l ON l.g = f.g AND l.label = f.label
           WHERE f.rn = 1 AND f.original <> ''),
fact AS (SELECT row_number() OVER (ORDER BY s.collision_id) AS accident_id, s.collision_id,
         year(s.crash_date)::BIGINT * 1000000 + month(s.crash_date) * 10000 + day(s.crash_date) * 100
           + CAST(substr(s.crash_time, 1, 2) AS INTEGER) AS timestamp_id,
         {", ".join(keys)},
         CAST({filled} AS INTEGER) AS n_vehicles,
         CAST({injured} + {killed} AS INTEGER) AS n_victims,
         CAST({injured} AS INTEGER) AS n_injured, CAST({killed} AS INTEGER) AS n_killed, {copies},
         CAST(year(s.crash_date) AS INTEGER) AS year, CAST(month(s.crash_date) AS INTEGER) AS month,
         CAST(day(s.crash_date) AS INTEGER) AS day, CAST(substr(s.crash_time, 1, 2) AS INTEGER) AS hour,
         make_timestamp(year(s.crash_date), month(s.crash_date), day(s.crash_date),
                        CAST(substr(s.crash_time, 1, 2) AS INTEGER), 0, 0) AS date_obj,
         s.borough, CAST(s.zip_code AS VARCHAR) AS zip_text, s.on_street_name, s.cross_street_name, s.off_street_name,
         s.latitude, s.longitude,
         sha256({address}) AS address_id,
         CASE WHEN NOT isnan(s.latitude) AND NOT isnan(s.longitude) AND abs(s.latitude) < 1000 AND abs(s.longitude) < 1000
              THEN (CAST(CAST(CAST(s.latitude AS VARCHAR) AS DECIMAL(9,6)) * 1000000 AS BIGINT) + 1000000000) * 2000000000
                   + (CAST(CAST(CAST(s.longitude AS VARCHAR) AS DECIMAL(9,6)) * 1000000 AS BIGINT) + 1000000000) END
           AS coordinate_id
         FROM staging s {" ".join(joins)})"""


# DuckDB CTEs over the input tables: staging, then the star of the whole feed.
STAR_SQL = _star_sql()
