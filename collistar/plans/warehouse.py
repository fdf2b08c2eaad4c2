"""Warehouse runs over a state folder: extract, transform (corrections), load.

Folder layout below ``root``::

    staging/  rejects/                   staged rows and refused rows (batches)
    corrections/v=<n>/{factor,vehicle}/  reviewed correction CSVs, one version per refresh
    dim_labels/ dim_timestamps/ dim_addresses/ dim_coordinates/ fact_accidents/

Every table is appended through atomic batch publishes, dimensions before the
fact, and every append is an anti join against what is stored, so a run that
stopped can be repeated and a rerun without new records changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collistar import spec
from collistar.operators.corrections import (
    GROUP,
    dimension_upsert,
    pending_corrections,
    refresh_corrections,
    slot_vocabulary,
    stable_label_keys,
)
from collistar.operators.dimensions import address_dimension, coordinate_dimension, time_dimension
from collistar.operators.facts import fact_build
from collistar.operators.reports import (
    DEFAULT_FROM,
    DEFAULT_TO,
    accidents_by_time_unit,
    casualties_by_borough,
    casualties_by_factor,
    casualties_by_street,
    casualties_over_time,
    location_heatmap,
    primary_factor_frequency,
    vehicle_type_share,
)
from collistar.plans.staging import (
    REJECT_COLUMNS,
    STAGING_SCHEMA,
    assert_unique,
    read_rejects,
    read_staging,
    stage_records,
)
from collistar.plans.star import Star, build_star, keys_from_labels
from collistar.sources import tables
from collistar.sources.corrections_csv import read_correction_tables, write_correction_tables

LABEL_SCHEMA = T.StructType(
    [T.StructField(GROUP, T.StringType()), T.StructField("label_id", T.LongType()), T.StructField("label", T.StringType())]
)


@dataclass
class Warehouse:
    """A warehouse state folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # Staging ---------------------------------------------------------------

    def staging(self) -> DataFrame:
        return read_staging(self.spark, self.path("staging"))

    def rejects(self) -> DataFrame:
        return read_rejects(self.spark, self.path("rejects"))

    def extract(self, raw: DataFrame, batch: str) -> None:
        """Stage the records of ``raw`` whose id is not staged yet (atomic, repeatable).

        ``batch`` labels the delivery; each call publishes under a name of its own,
        so later rows of the same run are appended too, and each reject once.
        """
        staged = stage_records(raw)
        new_rows = tables.rows_not_in(staged.staging, self.path("staging"), "collision_id", STAGING_SCHEMA)
        tables.append_new_rows(staged.rejects.select(*REJECT_COLUMNS), self.path("rejects"), batch)
        tables.publish_batch(new_rows, self.path("staging"), tables.new_batch_name(batch), check=assert_unique)

    # Corrections -----------------------------------------------------------

    def correction_versions(self) -> list[int]:
        return sorted(int(b) for b in tables.batch_names(self.spark, self.path("corrections")) if b.isdigit())

    def corrections(self, given: DataFrame | None = None) -> DataFrame:
        """The newest reviewed correction tables, or ``given`` before the first refresh."""
        versions = self.correction_versions()
        if not versions:
            if given is None:
                raise ValueError("no correction tables yet")
            return given
        base = self.path(f"corrections/batch={versions[-1]}")
        return read_correction_tables(
            self.spark, {"factor": f"{base}/factor", "vehicle": f"{base}/vehicle"}, blank_as_null=False
        )

    def refresh_corrections(self, given: DataFrame) -> DataFrame:
        """Merge unseen staging labels and write the result as a new reviewed version."""
        current = tables.materialize(self.corrections(given), "corrections")
        refreshed = refresh_corrections(current, slot_vocabulary(self.staging()))
        versions = self.correction_versions()
        version = (versions[-1] + 1) if versions else 1
        scratch = self.path(f"corrections/_incoming-{version}")
        write_correction_tables(refreshed, scratch, order=[F.col("line_no")])
        fs_publish(self.spark, scratch, self.path(f"corrections/batch={version}"))
        return self.corrections()

    def pending(self, given: DataFrame) -> DataFrame:
        return pending_corrections(self.corrections(given), slot_vocabulary(self.staging()))

    # Star ------------------------------------------------------------------

    def labels(self) -> DataFrame:
        return tables.read_batches(self.spark, self.path("dim_labels"), LABEL_SCHEMA)

    def fact(self) -> DataFrame:
        return self._read("fact_accidents")

    def _read(self, name: str) -> DataFrame:
        path = self.path(name)
        if not tables.batch_names(self.spark, path):
            return None
        return self.spark.read.option("recursiveFileLookup", "true").parquet(path)

    def dimension_batches(self) -> dict[str, list[str]]:
        """The batches that each dimension table has now."""
        names = ("dim_timestamps", "dim_addresses", "dim_coordinates", "dim_labels")
        return {n: tables.batch_names(self.spark, self.path(n)) for n in names}

    def dimensions(self, batches: dict[str, list[str]]) -> dict[str, DataFrame]:
        """The dimension tables as they were when they had these batches."""
        return {n: self.spark.read.parquet(*[f"{self.path(n)}/batch={b}" for b in found]) for n, found in batches.items()}

    def load(self, corrections: DataFrame, given_labels: DataFrame | None, batch: str) -> DataFrame:
        """Load staged rows not yet in the fact; returns the fact table.

        Label keys: labels already in the dimension keep their (smallest) key;
        new labels get keys after the group's maximum, by smallest
        (lower-cased original, original). Facts continue after the highest
        accident_id in collision_id order. Dimensions are appended first.
        """
        spark = self.spark
        batch = tables.new_batch_name(batch)  # what an earlier call left out is appended now
        stored = self.labels()
        if given_labels is not None and not tables.batch_names(spark, self.path("dim_labels")):
            tables.publish_batch(given_labels.select(GROUP, "label_id", "label"), self.path("dim_labels"), "given")
            stored = self.labels()
        corrections = tables.materialize(corrections, "load_corrections")
        upserted = dimension_upsert(stored, corrections, order="spelling")
        new_labels = upserted.join(stored.select(GROUP, "label_id"), [GROUP, "label_id"], "left_anti")
        tables.publish_batch(new_labels, self.path("dim_labels"), batch)
        labels = stable_label_keys(self.labels())

        fact = self.fact()
        staged = self.staging()
        if fact is not None:
            # Most files are loaded as a whole; only the others are read for their rows.
            files = tables.files_with_keys_not_in(staged, fact, "collision_id")
            staged = spark.read.schema(STAGING_SCHEMA).parquet(*files) if files else spark.createDataFrame([], STAGING_SCHEMA)
            staged = tables.materialize(staged.join(fact.select("collision_id"), "collision_id", "left_anti"), "to_load")
        key_map = keys_from_labels(corrections, labels)
        for name, dim, key in (
            ("dim_timestamps", time_dimension(staged), "timestamp_id"),
            ("dim_addresses", address_dimension(staged), "address_id"),
            ("dim_coordinates", coordinate_dimension(staged), "coordinates_id"),
        ):
            stored_dim = self._read(name)
            new = dim if stored_dim is None else dim.join(stored_dim.select(key), key, "left_anti")
            tables.publish_batch(new, self.path(name), batch)
        start = 0 if fact is None else (fact.agg(F.max("accident_id")).collect()[0][0] or 0)
        new_facts = fact_build(staged, key_map, start, rows=staged.count())
        tables.publish_batch(new_facts.select(*spec.FACT_COLUMNS), self.path("fact_accidents"), batch)
        return self.fact()

    def counts(self) -> DataFrame:
        """Row count of every table of the warehouse."""
        found = {"staging": self.staging(), "rejects": self.rejects()}
        corrections = self.corrections() if self.correction_versions() else None
        labels = self.labels()
        for g, lines, names in (("factor", "factor_corrections", "dim_contributing_factors"), ("vehicle", "vehicle_corrections", "dim_vehicles")):
            found[lines] = None if corrections is None else corrections.where(F.col(GROUP) == g)
            found[names] = labels.where(F.col(GROUP) == g)
        for name in ("dim_timestamps", "dim_addresses", "dim_coordinates", "fact_accidents"):
            found[name] = self._read(name)
        none = self.spark.range(0)
        counts = [(none if df is None else df).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in found.items()]
        return tables.materialize(reduce(DataFrame.unionByName, counts), "counts")


def fs_publish(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a finished folder into place; an existing destination is left alone."""
    jvm = spark._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(d):
        return
    if not fs.rename(s, d):
        raise RuntimeError(f"could not publish {src} as {dst}")


def run_warehouse(
    raw: DataFrame,
    given_corrections: DataFrame,
    given_labels: DataFrame,
    root: str,
    stop_on_pending: bool = False,
) -> DataFrame:
    """One run: extract to staging, refresh the corrections, load the star.

    With ``stop_on_pending`` the run stops after writing staging and the
    corrections when staging holds labels the previous correction tables did
    not list, so a person can review them first; a later run completes it.
    Returns the row count of every table.
    """
    spark = raw.sparkSession
    wh = Warehouse(spark, root)
    batch = str(raw.agg(F.max(spec.FETCH_BATCH)).collect()[0][0])
    wh.extract(raw, batch)
    before = wh.corrections(given_corrections)
    has_pending = bool(pending_corrections(before, slot_vocabulary(wh.staging())).limit(1).collect())
    corrections = wh.refresh_corrections(given_corrections) if has_pending or not wh.correction_versions() else before
    if stop_on_pending and has_pending:
        return wh.counts()
    wh.load(corrections, given_labels, batch)
    return wh.counts()


def incremental_star_load(
    staged_runs: DataFrame, given_corrections: DataFrame, given_labels: DataFrame, root: str, split_run: int = 28
) -> DataFrame:
    """Two loads over a state folder: rows staged by runs up to ``split_run``, then the rest.

    ``staged_runs`` holds staging rows with the ``fetch_batch`` that staged them.
    Before each load the corrections are merged with the rows staged so far.
    """
    wh = Warehouse(staged_runs.sparkSession, root)
    first = F.col(spec.FETCH_BATCH) <= split_run
    for batch, rows in (("1", staged_runs.where(first)), ("2", staged_runs.where(~first))):
        load_staged(wh, rows, given_corrections, given_labels, batch)
    return wh.fact()


def load_staged(wh: Warehouse, rows: DataFrame, given_corrections: DataFrame, given_labels: DataFrame, batch: str) -> None:
    """Adds the staged ``rows`` that the warehouse lacks, refreshes its corrections and loads their facts."""
    new_rows = tables.rows_not_in(rows.select(*spec.STAGING_COLUMNS), wh.path("staging"), "collision_id", STAGING_SCHEMA)
    tables.publish_batch(new_rows, wh.path("staging"), batch)
    wh.load(wh.refresh_corrections(given_corrections), given_labels, batch)


def rebuild_star(staging: DataFrame, corrections: DataFrame, root: str) -> Star:
    """Replace every derived table with a star rebuilt from staging.

    The new star is written as a new version folder ``root/star/batch=<n>``
    and published by one rename; readers take the newest version. Keys start
    again from 1, so edited corrections reach old facts. The rebuild reads only
    staging and the corrections, never the star it replaces.
    """
    spark = staging.sparkSession
    star_root = f"{root.rstrip('/')}/star"
    versions = sorted(int(b) for b in tables.batch_names(spark, star_root) if b.isdigit())
    version = (versions[-1] + 1) if versions else 1
    scratch = f"{star_root}/_incoming-{version}"
    from collistar.plans.star import merged_corrections, write_star

    refreshed = tables.materialize(merged_corrections(staging, corrections), "rebuild_corrections")
    star = build_star(staging, refreshed)
    write_star(spark, star, scratch)
    fs_publish(spark, scratch, f"{star_root}/batch={version}")
    return star


def read_current_star_fact(spark: SparkSession, root: str) -> DataFrame:
    star_root = f"{root.rstrip('/')}/star"
    versions = sorted(int(b) for b in tables.batch_names(spark, star_root) if b.isdigit())
    path = f"{star_root}/batch={versions[-1]}/fact_accidents"
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


PANELS = (
    "casualties_over_time",
    "accidents_by_time_unit",
    "vehicle_type_share",
    "casualties_by_factor",
    "primary_factor_frequency",
    "location_heatmap",
    "casualties_by_street",
    "casualties_by_borough",
)


def dashboard_panels(star: Star, grain: str = "year", start=DEFAULT_FROM, end=DEFAULT_TO, as_of=None) -> dict[str, DataFrame]:
    """The eight dashboard panels for a grain and time range."""
    import datetime as dt

    as_of = as_of or dt.date.today()
    facts, time = star.facts, star.time
    return {
        "casualties_over_time": casualties_over_time(star.measures, time, grain),
        "accidents_by_time_unit": accidents_by_time_unit(star.measures, time, grain, start, end),
        "vehicle_type_share": vehicle_type_share(facts, star.vehicle_dimension()),
        "casualties_by_factor": casualties_by_factor(facts, star.factor_dimension()),
        "primary_factor_frequency": primary_factor_frequency(facts, star.factor_dimension()),
        "location_heatmap": location_heatmap(star.measures, time, star.coordinates, as_of),
        "casualties_by_street": casualties_by_street(star.measures, star.address),
        "casualties_by_borough": casualties_by_borough(star.measures, star.address),
    }


def dashboard_refresh(star: Star, root: str, grain: str = "year", start=DEFAULT_FROM, end=DEFAULT_TO, as_of=None) -> DataFrame:
    """Write the eight panels as one snapshot folder and return them in long form.

    Long form: ``panel``, ``dimension`` (the panel's label as text), ``metric``
    and ``value`` (as double), one row per panel row and measure.
    """
    panels = dashboard_panels(star, grain, start, end, as_of)
    out = None
    for name, df in panels.items():
        tables.publish_batch(df, f"{root.rstrip('/')}/{name}", "0")
        stored = tables.read_batches(star.facts.sparkSession, f"{root.rstrip('/')}/{name}", df.schema)
        dims = [c for c, t in df.dtypes if t in ("string", "timestamp_ntz", "date") or t.startswith("decimal(9")]
        metrics = [c for c in df.columns if c not in dims]
        label = F.concat_ws(" | ", *[F.col(c).cast("string") for c in dims]) if dims else F.lit("")
        long = stored.select(
            F.lit(name).alias("panel"),
            label.alias("dimension"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
        ).select("panel", "dimension", "m.metric", "m.value")
        out = long if out is None else out.unionByName(long)
    return out
