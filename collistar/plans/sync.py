"""Sync runs: the high-water-mark extract, upserts by id, and reconciliation.

The feed is delivered in numbered sync runs (``fetch_batch``). The classic
extract only takes ids above the highest id already staged, so late records and
edits of staged records are never fetched; an upsert by id takes both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collistar import spec
from collistar.functions import parse_long
from collistar.operators.cleaning import casualty_columns
from collistar.operators.quality import table_stats
from collistar.operators.versions import has_key, repeated_keys
from collistar.plans.staging import (
    REJECT_COLUMNS,
    STAGING_SCHEMA,
    Staged,
    assert_unique,
    read_rejects,
    read_staging,
    row_digest,
    stage_records,
)
from collistar.sources import tables
from collistar.sources.store import IDS_PER_PART, Snapshot, Store


def run_numbers(raw: DataFrame) -> list[int]:
    """The sync runs present in the feed, ascending (one small aggregate)."""
    return [r[0] for r in raw.select(spec.FETCH_BATCH).distinct().orderBy(spec.FETCH_BATCH).collect()]


def staged_mark(spark: SparkSession, staging_path: str) -> int | None:
    """Highest staged collision_id, or None while staging is empty."""
    return table_stats(read_staging(spark, staging_path)).collect()[0]["max_id"]


def extract_run(raw: DataFrame, run: int, staging_path: str, rejects_path: str) -> int:
    """Stage one sync run above the current mark; returns the rows appended.

    See :func:`append_run`. A run that was already published is skipped, so a
    stopped replay can simply restart.
    """
    spark = raw.sparkSession
    if str(run) in tables.batch_names(spark, staging_path):
        return 0
    rows = raw.where((F.col(spec.FETCH_BATCH) == run) & parse_long("collision_id").isNotNull())
    before = read_staging(spark, staging_path).count()
    append_run(stage_records(rows), run, staging_path, rejects_path)
    return read_staging(spark, staging_path).count() - before


def append_run(staged: Staged, run: int, staging_path: str, rejects_path: str) -> None:
    """Publish what run ``run`` stages and refuses above the highest staged id, as batch ``run``.

    Versions are chosen per id, so it makes no difference that the ids up to the
    mark are left out afterwards. The key is checked before the rows can be seen.
    """
    mark = staged_mark(staged.rows.sparkSession, staging_path)
    rows, rejects = (df.where(F.col(spec.FETCH_BATCH) == run) for df in (staged.rows, staged.rejects))
    if mark is not None:
        rows, rejects = rows.where(F.col("collision_id") > mark), rejects.where(parse_long("collision_id") > mark)
    tables.publish_batch(rejects.select(*REJECT_COLUMNS), rejects_path, str(run))
    tables.publish_batch(rows.select(*spec.STAGING_COLUMNS), staging_path, str(run), check=assert_unique)


def replay_extract(raw: DataFrame, staging_path: str, rejects_path: str) -> DataFrame:
    """Replay every sync run in order with the high-water mark; returns staging.

    The rows of all open runs are cleaned in one pass and written apart by run, so
    that each run reads its own rows only.
    """
    spark = raw.sparkSession
    done = set(tables.batch_names(spark, staging_path))
    runs = [run for run in run_numbers(raw) if str(run) not in done]
    if runs:
        rows = raw.where(F.col(spec.FETCH_BATCH).isin(runs) & parse_long("collision_id").isNotNull())
        staged = stage_records(rows, by=[spec.FETCH_BATCH])
        staged = Staged(*(tables.materialize(df, "by_run", by=spec.FETCH_BATCH) for df in (staged.rows, staged.rejects)))
    for run in runs:
        append_run(staged, run, staging_path, rejects_path)
    return read_staging(spark, staging_path)


def staged_per_run(raw: DataFrame) -> DataFrame:
    """The rows that each sync run alone would stage, with its ``fetch_batch``."""
    return stage_records(raw.where(parse_long("collision_id").isNotNull()), by=[spec.FETCH_BATCH]).rows


def above_mark(per_run: DataFrame) -> DataFrame:
    """Rows of :func:`staged_per_run` that were above the high-water mark when their run came.

    A run stages its valid rows above the mark, and the mark after run b is the
    running maximum of each run's highest valid id. So the mark before each run
    comes from a per-run aggregate (one row per run) and a running max over that
    small table, broadcast back by run number. Output: ``fetch_batch`` (the run
    that staged the row) and the staging columns.
    """
    marks = per_run.groupBy(spec.FETCH_BATCH).agg(F.max("collision_id").alias("_run_max"))
    earlier = Window.orderBy(spec.FETCH_BATCH).rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("_mark", F.max("_run_max").over(earlier)).select(spec.FETCH_BATCH, "_mark")
    return (
        per_run.join(F.broadcast(marks), spec.FETCH_BATCH)
        .where(F.col("_mark").isNull() | (F.col("collision_id") > F.col("_mark")))
        .select(spec.FETCH_BATCH, *spec.STAGING_COLUMNS)
    )


def high_water_mark_staging(raw: DataFrame) -> DataFrame:
    """The final staging of the high-water-mark replay, computed in one pass."""
    return above_mark(staged_per_run(raw))


VERSIONED_STAGING = T.StructType([T.StructField(spec.FETCH_BATCH, T.IntegerType()), *STAGING_SCHEMA.fields])


def read_upserted(spark: SparkSession, staging_path: str) -> DataFrame:
    """The merged staging table: one row per id with the run that delivered it."""
    return tables.read_newest_version(spark, staging_path, VERSIONED_STAGING)


def fresh_versions(per_run: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged rows per run that ``stored`` lacks: new ids, later runs, and other values of the same run."""
    row = F.struct(*[F.col(c) for c in spec.STAGING_COLUMNS])
    known = stored.select("collision_id", F.col(spec.FETCH_BATCH).alias("_run"), row.alias("_row"))
    joined = per_run.select(spec.FETCH_BATCH, *spec.STAGING_COLUMNS).join(known, "collision_id", "left")
    later = (F.col(spec.FETCH_BATCH) > F.col("_run")) | ((F.col(spec.FETCH_BATCH) == F.col("_run")) & (F.col("_row") != row))
    return joined.where(F.col("_run").isNull() | later).select(spec.FETCH_BATCH, *spec.STAGING_COLUMNS)


def staging_changes(fresh: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per sync run and id, whether the run inserted or updated staging.

    ``fresh`` has the passing version of each id and run, ``stored`` what staging
    held before. Per id the versions are compared in run order; an id has at most
    one row per run, so each window partition is bounded by the number of runs.
    Only digests of the rows are shuffled.
    """
    row = F.struct(*row_digest()).alias("_row")
    versions = fresh.select(spec.FETCH_BATCH, "collision_id", row, F.lit(True).alias("_new"))
    if stored is not None:
        before = stored.join(fresh.select("collision_id").distinct(), "collision_id", "left_semi")
        versions = versions.unionByName(before.select(spec.FETCH_BATCH, "collision_id", row, F.lit(False).alias("_new")))
    by_id = Window.partitionBy("collision_id").orderBy("_new", spec.FETCH_BATCH)
    action = F.when(F.col("_prev").isNull(), F.lit("insert")).when(F.col("_prev") != F.col("_row"), F.lit("update"))
    changed = versions.withColumn("_prev", F.lag("_row").over(by_id)).where("_new")
    return changed.select(spec.FETCH_BATCH, "collision_id", action.alias("action")).where(F.col("action").isNotNull())


def newest_versions(per_run: DataFrame) -> DataFrame:
    """Each id's row of its highest run; rows of ids that came in one run only stay where they are read."""
    per_run = per_run.where(F.col("collision_id").isNotNull())
    several = repeated_keys(per_run, ["collision_id"], F.max(spec.FETCH_BATCH).alias("_last"))
    if several is None:
        return per_run
    last = per_run.join(several, has_key(["collision_id"])).where(F.col(spec.FETCH_BATCH) == F.col("_last"))
    return per_run.join(several, has_key(["collision_id"]), "left_anti").unionByName(last.select(per_run.columns))


def upsert_runs(raw: DataFrame, staging_path: str, rejects_path: str) -> DataFrame:
    """Merge the runs in ``raw`` into the stored staging table; returns the change log.

    Runs may come in several calls, and a run may be delivered again with more
    rows or other values; rows older than what staging holds change nothing.
    Plain Parquet has no row-level MERGE, so the merged table is published as its
    next version (:func:`read_upserted` reads the newest). Rejects are appended
    once each.
    """
    spark = raw.sparkSession
    staged = stage_records(raw, by=[spec.FETCH_BATCH], materialize_versions=True)
    stored = read_upserted(spark, staging_path)
    fresh = tables.materialize(fresh_versions(staged.rows, stored), "fresh")
    changes = tables.materialize(staging_changes(fresh, stored), "changes")
    merged = newest_versions(fresh).select(stored.columns)
    merged = merged.unionByName(stored.join(fresh.select("collision_id"), "collision_id", "left_anti").select(stored.columns))
    tables.append_new_rows(staged.rejects.select(*REJECT_COLUMNS), rejects_path, "upsert")
    if not fresh.isEmpty():
        tables.publish_version(merged, staging_path)
    return changes


def store_runs(store: Store, raw: DataFrame, width: int = IDS_PER_PART) -> None:
    """Adds what each sync run stages to the stored versions, each run in files of its own and visible on its own.

    Runs that are stored already are left out. :func:`read_stored` gives the staging table.
    """
    last = store.snapshot().notes.get("run", -1)
    raw = raw.where(F.col(spec.FETCH_BATCH) > last)
    runs = run_numbers(raw)
    draft = store.draft()
    if not draft.has("versions"):
        draft.create("versions", VERSIONED_STAGING, "collision_id", width)
        draft.publish()
    rows = staged_per_run(raw).select(*VERSIONED_STAGING.names, F.col(spec.FETCH_BATCH).alias("run"))
    written = draft.write("versions", rows, by="run")
    for run in runs:
        draft = store.draft()
        draft.add("versions", written.get(str(run), {}))
        draft.notes["run"] = run
        draft.publish()


def read_stored(snapshot: Snapshot) -> DataFrame:
    """Staging as a snapshot has it: each id's newest version."""
    return newest_versions(snapshot.read("versions")).select(*spec.STAGING_COLUMNS)


def compact_runs(store: Store) -> None:
    """Gives each id range one folder and drops superseded versions; earlier snapshots keep their files."""
    draft = store.draft()
    scattered = [r for r, folders in draft.ranges("versions").items() if len(folders) > 1]
    if scattered:
        draft.rewrite("versions", scattered, newest_versions(draft.read("versions", scattered)).select(*VERSIONED_STAGING.names))
        draft.publish()


def published_figure_changes(per_run: DataFrame) -> DataFrame:
    """Per sync run and crash year the accidents, injured and killed in staging, where the run changed them.

    A version adds its figures to its year and takes those of the version before off
    theirs. The running sums go over one row per run and year.
    """
    casualties = casualty_columns()
    figures = F.struct(F.year("crash_date").alias("year"), F.lit(1).alias("accidents"), casualties["n_injured"].alias("injured"), casualties["n_killed"].alias("killed"))
    versions = per_run.select(spec.FETCH_BATCH, "collision_id", figures.alias("new"))
    by_id = Window.partitionBy("collision_id").orderBy(spec.FETCH_BATCH)  # a row per run at most
    versions = versions.withColumn("old", F.lag("new").over(by_id))
    names = ("accidents", "injured", "killed")
    signed = [F.struct(F.col(f"{v}.year").alias("year"), *[(sign * F.col(f"{v}.{c}")).alias(c) for c in names]) for v, sign in (("new", 1), ("old", -1))]
    moved = versions.select(spec.FETCH_BATCH, F.explode(F.array(*signed)).alias("c")).where(F.col("c.year").isNotNull())
    changes = moved.groupBy(F.col(spec.FETCH_BATCH), F.col("c.year").alias("year")).agg(*[F.sum(f"c.{c}").alias(f"{c}_change") for c in names])
    changes = changes.where(" OR ".join(f"{c}_change <> 0" for c in names))
    so_far = Window.partitionBy("year").orderBy(spec.FETCH_BATCH)
    return changes.select(spec.FETCH_BATCH, "year", *[F.sum(f"{c}_change").over(so_far).alias(c) for c in names], *[f"{c}_change" for c in names])


def missed_late_records(current: Staged, incremental: DataFrame) -> DataFrame:
    """Current staged rows the high-water-mark staging lacks ('missed') or holds stale.

    ``current`` is staging of the whole feed (latest versions); ``incremental``
    the replayed high-water-mark staging. Only ids of the current state are listed.
    Rows are compared by digest.
    """
    cur = current.rows.select("collision_id", spec.FETCH_BATCH, F.struct(*row_digest()).alias("_cur"))
    inc = incremental.select("collision_id", F.struct(*row_digest()).alias("_inc"))
    joined = cur.join(inc, "collision_id", "left")
    return joined.select(
        "collision_id",
        F.when(F.col("_inc").isNull(), F.lit("missed"))
        .when(~F.col("_inc").eqNullSafe(F.col("_cur")), F.lit("stale"))
        .alias("reason"),
        F.col(spec.FETCH_BATCH).cast("int").alias(spec.FETCH_BATCH),
    ).where(F.col("reason").isNotNull())


__all__ = [
    "extract_run",
    "high_water_mark_staging",
    "missed_late_records",
    "read_rejects",
    "replay_extract",
    "run_numbers",
    "staged_mark",
    "read_upserted",
    "staging_changes",
    "upsert_runs",
]
