"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``crash_records``, ``factor_corrections``, ``vehicle_corrections``,
``dim_contributing_factors``, ``dim_vehicles``, ``unemployment_counts``, one
Parquet file each) and returns a DataFrame. Jobs that persist tables write them
below the session's checkpoint folder (see :mod:`collistar.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collistar.operators import cleaning, corrections, joins, olap, places, quality, reports, review, sketches, versions
from collistar.operators.corrections import GROUP, long_form
from collistar.operators.dimensions import address_dimension as _address_dimension
from collistar.operators.dimensions import coordinate_dimension as _coordinate_dimension
from collistar.operators.dimensions import time_dimension as _time_dimension
from collistar.operators.facts import fact_build as _fact_build
from collistar.operators.facts import SLOT_KEYS as _SLOT_KEYS
from collistar.operators.facts import slot_lookup as _slot_lookup
from collistar.operators.keys import consecutive_keys
from collistar import spec as _spec
from collistar.plans import stored_cubes, stored_star, sync, warehouse
from collistar.plans.staging import read_staging, stage_records, write_staging
from collistar.plans.star import Star, load_star, write_star
from collistar.session import checkpoint_root, new_work_dir
from collistar.sources import feed, tables
from collistar.sources.corrections_csv import read_correction_tables, write_correction_tables
from collistar.sources.store import SnapshotConflict, Store
from collistar.sources.tables import materialize
from collistar.sources.typed_csv import unemployment_by_region as _unemployment_by_region
from collistar.sources.raw import read_raw_records, read_table

# The heatmap panel shows the month before this date (February 2020, a leap month).
HEATMAP_AS_OF = dt.date(2020, 3, 10)


def raw_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw_records(spark, f"{sf_dir.rstrip('/')}/crash_records.parquet")


def given_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both correction tables in long form ``(slot_group, line_no, original, corrected)``."""
    return long_form(
        factor=read_table(spark, sf_dir, "factor_corrections"),
        vehicle=read_table(spark, sf_dir, "vehicle_corrections"),
    )


def given_label_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The earlier load's label dimensions in long form ``(slot_group, label_id, label)``."""
    factors = read_table(spark, sf_dir, "dim_contributing_factors").select(
        F.lit("factor").alias(GROUP), F.col("contributing_factor_id").cast("bigint").alias("label_id"),
        F.col("contributing_factor").alias("label"),
    )
    vehicles = read_table(spark, sf_dir, "dim_vehicles").select(
        F.lit("vehicle").alias(GROUP), F.col("vehicle_id").cast("bigint").alias("label_id"),
        F.col("vehicle_type").alias("label"),
    )
    return factors.unionByName(vehicles)


def staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged rows of the whole feed (lazy)."""
    return stage_records(raw_records(spark, sf_dir)).staging


def staged_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staging materialised once in the checkpoint folder, as the warehouse stores it.

    Jobs that read staging several times (vocabulary, label keys, dimensions,
    fact) then scan the stored rows instead of repeating the version choice.
    """
    return materialize(staging(spark, sf_dir), "staging")


def star(spark: SparkSession, sf_dir: str) -> Star:
    """The star of the whole feed with the merged correction tables."""
    return load_star(staged_table(spark, sf_dir), given_corrections(spark, sf_dir))


def stored(spark: SparkSession, sf_dir: str) -> Star:
    """The star of the whole feed as stored tables, for reports.

    The first report of an application stores it below the checkpoint folder; later
    ones read it, as long as the feed and the correction tables stay the same.
    """
    inputs = [f"{sf_dir.rstrip('/')}/{name}.parquet" for name in ("crash_records", "factor_corrections", "vehicle_corrections")]
    application = spark.sparkContext.applicationId
    store = Store(spark, f"{checkpoint_root(spark)}/star-{application}-{tables.fingerprint(spark, *inputs)}")
    if not store.snapshot_numbers():
        try:
            stored_star.store_star(store, staging(spark, sf_dir), given_corrections(spark, sf_dir))
        except SnapshotConflict:
            pass  # another report of the application has just stored it
    return stored_star.read_star(store.snapshot())


# Projection, filters and cleaning.


def source_projection(spark, sf_dir):
    return cleaning.source_projection(raw_records(spark, sf_dir))


def informative_slot_filter(spark, sf_dir):
    return cleaning.informative_slot_filter(raw_records(spark, sf_dir))


def valid_coordinates_filter(spark, sf_dir):
    return cleaning.valid_coordinates_filter(raw_records(spark, sf_dir))


def clean_strings(spark, sf_dir):
    return cleaning.clean_strings(raw_records(spark, sf_dir))


def coerce_int(spark, sf_dir):
    raw = raw_records(spark, sf_dir)
    return cleaning.coerce_int(raw, cleaning.INT_DEFAULTS).select(
        "fetch_batch", "fetched_at", "collision_id", *cleaning.INT_DEFAULTS
    )


def coerce_float(spark, sf_dir):
    raw = raw_records(spark, sf_dir)
    return cleaning.coerce_float(raw, cleaning.FLOAT_DEFAULTS).select(
        "fetch_batch", "fetched_at", "collision_id", *cleaning.FLOAT_DEFAULTS
    )


def normalize_records(spark, sf_dir):
    return cleaning.normalize_records(raw_records(spark, sf_dir))


def zip_prefix_filter(spark, sf_dir):
    return cleaning.zip_prefix_filter(staging(spark, sf_dir))


def missing_slot_rows(spark, sf_dir):
    return cleaning.missing_slot_rows(staging(spark, sf_dir))


def vehicle_count(spark, sf_dir):
    return cleaning.vehicle_count(staging(spark, sf_dir))


def casualty_totals(spark, sf_dir):
    return cleaning.casualty_totals(staging(spark, sf_dir))


def casualty_totals_persons(spark, sf_dir):
    return cleaning.casualty_totals_persons(staging(spark, sf_dir))


# Versions of re-delivered records.


def latest_versions(spark, sf_dir):
    return versions.latest_versions(raw_records(spark, sf_dir))


def record_edit_history(spark, sf_dir):
    return versions.record_edit_history(raw_records(spark, sf_dir))


def reject_quarantine(spark, sf_dir):
    return stage_records(raw_records(spark, sf_dir)).rejects.select(
        "collision_id", "fetched_at", "crash_date", "crash_time", "reason"
    )


# Vocabularies and corrections.


def slot_vocabulary(spark, sf_dir):
    return corrections.slot_vocabulary(staging(spark, sf_dir))


def slot_union_distinct(spark, sf_dir):
    return corrections.slot_union_distinct(staging(spark, sf_dir))


def corrections_merge(spark, sf_dir):
    vocab = corrections.slot_vocabulary(staging(spark, sf_dir))
    return corrections.corrections_merge(given_corrections(spark, sf_dir), vocab)


def apply_corrections(spark, sf_dir):
    return corrections.apply_corrections(given_corrections(spark, sf_dir))


def apply_corrections_default(spark, sf_dir):
    vocab = corrections.slot_vocabulary(staging(spark, sf_dir))
    return corrections.apply_corrections_default(given_corrections(spark, sf_dir), vocab)


def case_variant_labels(spark, sf_dir):
    return corrections.case_variant_labels(staging(spark, sf_dir))


def correction_chain_report(spark, sf_dir):
    return corrections.correction_chain_report(given_corrections(spark, sf_dir))


def label_dimension(spark, sf_dir):
    return corrections.label_dimension(given_corrections(spark, sf_dir))


def label_key_map(spark, sf_dir):
    return corrections.label_key_map(given_corrections(spark, sf_dir))


def dimension_upsert(spark, sf_dir):
    vocab = corrections.slot_vocabulary(staging(spark, sf_dir))
    merged = corrections.corrections_merge(given_corrections(spark, sf_dir), vocab)
    return corrections.dimension_upsert(given_label_dimensions(spark, sf_dir), merged)


def pending_corrections(spark, sf_dir):
    vocab = corrections.slot_vocabulary(staging(spark, sf_dir))
    return corrections.pending_corrections(given_corrections(spark, sf_dir), vocab)


def corrections_history(spark, sf_dir):
    return review.corrections_history(read_table(spark, sf_dir, "correction_versions"))


def correction_impact(spark, sf_dir):
    saved = read_table(spark, sf_dir, "correction_versions")
    return review.correction_impact(staging(spark, sf_dir), given_corrections(spark, sf_dir), saved)


def suggest_corrections(spark, sf_dir):
    return review.suggest_corrections(staging(spark, sf_dir), given_corrections(spark, sf_dir))


# Places and regions.


def crash_hotspots(spark, sf_dir):
    return places.crash_hotspots(staged_table(spark, sf_dir))


def follow_on_crashes(spark, sf_dir):
    """Accidents shortly after and close to earlier ones."""
    return places.follow_on_crashes(staged_table(spark, sf_dir))


def infer_missing_boroughs(spark, sf_dir):
    return places.infer_missing_boroughs(staged_table(spark, sf_dir))


def unemployment_by_region(spark, sf_dir):
    return _unemployment_by_region(read_table(spark, sf_dir, "unemployment_counts"))


# Dimensions, keys and the fact.


def surrogate_keys(spark, sf_dir, start: int = 0):
    rows = staging(spark, sf_dir).select("collision_id")
    return consecutive_keys(rows, ["collision_id"], "surrogate_key", start=start)


def time_dimension(spark, sf_dir):
    return _time_dimension(staging(spark, sf_dir))


def coordinate_dimension(spark, sf_dir):
    return _coordinate_dimension(staging(spark, sf_dir))


def address_dimension(spark, sf_dir):
    return _address_dimension(staging(spark, sf_dir))


def slot_lookup(spark, sf_dir):
    key_map = corrections.label_key_map(given_corrections(spark, sf_dir))
    return _slot_lookup(staging(spark, sf_dir), key_map)


def fact_build(spark, sf_dir):
    key_map = corrections.label_key_map(given_corrections(spark, sf_dir))
    return _fact_build(staging(spark, sf_dir), key_map)


def star_join(spark, sf_dir):
    s = stored(spark, sf_dir)
    return joins.star_join(s.fact, s.time, s.address, s.vehicle_dimension())


def any_slot_join(spark, sf_dir):
    s = stored(spark, sf_dir)
    return joins.any_slot_join(s.fact, s.vehicle_dimension())


# Cubes.


def cube_time_borough(spark, sf_dir):
    s = stored(spark, sf_dir)
    return olap.cube_time_borough(s.measures, s.time, s.address)


def cube_vehicle_factor(spark, sf_dir):
    s = stored(spark, sf_dir)
    return olap.cube_vehicle_factor(s.facts, s.vehicle_dimension(), s.factor_dimension())


def cube_factor_borough(spark, sf_dir):
    s = stored(spark, sf_dir)
    return olap.cube_factor_borough(s.facts, s.factor_dimension(), s.address)


def cube_time_vehicle(spark, sf_dir):
    s = stored(spark, sf_dir)
    return olap.cube_time_vehicle(s.facts, s.time, s.vehicle_dimension())


# Dashboard reports.


def casualties_over_time(spark, sf_dir, grain: str = "year"):
    s = stored(spark, sf_dir)
    return reports.casualties_over_time(s.measures, s.time, grain)


def accidents_by_time_unit(spark, sf_dir, grain: str = "year"):
    s = stored(spark, sf_dir)
    return reports.accidents_by_time_unit(s.measures, s.time, grain)


def vehicle_type_share(spark, sf_dir):
    s = stored(spark, sf_dir)
    return reports.vehicle_type_share(s.facts, s.vehicle_dimension())


def top_vehicle_types(spark, sf_dir, k: int = 10):
    s = stored(spark, sf_dir)
    return reports.top_vehicle_types(s.facts, s.vehicle_dimension(), k)


def casualties_by_factor(spark, sf_dir):
    s = stored(spark, sf_dir)
    return reports.casualties_by_factor(s.facts, s.factor_dimension())


def primary_factor_frequency(spark, sf_dir):
    s = stored(spark, sf_dir)
    return reports.primary_factor_frequency(s.facts, s.factor_dimension())


def location_heatmap(spark, sf_dir, as_of: dt.date = HEATMAP_AS_OF, full_month: bool = False):
    s = stored(spark, sf_dir)
    return reports.location_heatmap(s.measures, s.time, s.coordinates, as_of, full_month)


def casualties_by_street(spark, sf_dir):
    s = stored(spark, sf_dir)
    return reports.casualties_by_street(s.measures, s.address)


def casualties_by_borough(spark, sf_dir):
    s = stored(spark, sf_dir)
    return reports.casualties_by_borough(s.measures, s.address)


def killed_per_year(spark, sf_dir):
    s = stored(spark, sf_dir)
    return reports.killed_per_year(s.measures, s.time)


def fact_preview(spark, sf_dir, n: int = 50):
    s = stored(spark, sf_dir)
    return reports.fact_preview(s.measures, s.time, n)


# Quality and estimates.


def table_stats(spark, sf_dir):
    return quality.table_stats(staging(spark, sf_dir))


def constraint_check(spark, sf_dir):
    return quality.constraint_check(unversioned_clean_rows(raw_records(spark, sf_dir)))


def unversioned_clean_rows(raw: DataFrame) -> DataFrame:
    """Raw rows passing the source filters and checks, cleaned, every version kept.

    Repeated raw rows are left in: the filters and cleaning work row by row, the
    key rule counts distinct cleaned rows and the length rule keeps a maximum, so
    removing them first would only add a shuffle of every raw column.
    """
    kept = cleaning.source_filters(raw)
    return cleaning.normalize_records(kept).where(
        F.col("collision_id").isNotNull() & F.col("crash_date").isNotNull() & F.col("crash_time").isNotNull()
    )


def approx_distinct_locations(spark, sf_dir):
    return sketches.approx_distinct_locations(staging(spark, sf_dir))


def approx_top_streets(spark, sf_dir, k: int = 20):
    return sketches.top_streets(staging(spark, sf_dir), k)


# Jobs that write tables below the session's checkpoint folder.


def stage_crash_records(spark, sf_dir):
    """Stage the whole feed: staging and rejects tables, then staging read back."""
    root = new_work_dir(spark, "stage")
    staged = stage_records(raw_records(spark, sf_dir), materialize_versions=True)
    write_staging(staged, f"{root}/staging", f"{root}/rejects")
    return read_staging(spark, f"{root}/staging")


def load_star_schema(spark, sf_dir):
    """Build and write the star (dimensions first); returns the fact read back."""
    root = new_work_dir(spark, "star")
    s = star(spark, sf_dir)
    return write_star(spark, s, root)


def rebuild_star(spark, sf_dir):
    """Rebuild every derived table from staging as a new star version; returns its fact."""
    root = new_work_dir(spark, "rebuild")
    warehouse.rebuild_star(staged_table(spark, sf_dir), given_corrections(spark, sf_dir), root)
    return warehouse.read_current_star_fact(spark, root)


def corrections_write(spark, sf_dir):
    """Write both given tables as sorted review CSVs and read them back."""
    root = new_work_dir(spark, "corrections")
    paths = write_correction_tables(given_corrections(spark, sf_dir), root)
    return read_correction_tables(spark, paths)


def refresh_corrections(spark, sf_dir):
    """Merge staging labels into both tables, write a new reviewed version, read it back."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "refresh"))
    tables.publish_batch(staged_table(spark, sf_dir), wh.path("staging"), "0")
    return wh.refresh_corrections(given_corrections(spark, sf_dir))


def run_warehouse(spark, sf_dir, stop_on_pending: bool = False):
    """One warehouse run from an empty state folder; returns the row count per table."""
    return warehouse.run_warehouse(
        raw_records(spark, sf_dir),
        given_corrections(spark, sf_dir),
        given_label_dimensions(spark, sf_dir),
        new_work_dir(spark, "warehouse"),
        stop_on_pending=stop_on_pending,
    )


def incremental_star_load(spark, sf_dir):
    """High-water-mark staging loaded in two steps onto the given label dimensions."""
    staged_runs = materialize(sync.high_water_mark_staging(raw_records(spark, sf_dir)), "hwm")
    return warehouse.incremental_star_load(
        staged_runs,
        given_corrections(spark, sf_dir),
        given_label_dimensions(spark, sf_dir),
        new_work_dir(spark, "incremental"),
    )


def dashboard_refresh(spark, sf_dir, grain: str = "month"):
    """All eight dashboard panels for a grain, written as one snapshot, in long form."""
    return warehouse.dashboard_refresh(
        stored(spark, sf_dir), new_work_dir(spark, "dashboard"), grain=grain, as_of=HEATMAP_AS_OF
    )


# Sync runs.


def incremental_extract(spark, sf_dir):
    """Replay every sync run with the high-water mark into a staging table."""
    root = new_work_dir(spark, "extract")
    return sync.replay_extract(raw_records(spark, sf_dir), f"{root}/staging", f"{root}/rejects")


def staging_upsert(spark, sf_dir):
    """Per run and id, the insert or update that merging the run made to staging."""
    root = new_work_dir(spark, "upsert")
    return sync.upsert_runs(raw_records(spark, sf_dir), f"{root}/staging", f"{root}/rejects")


def stored_star_and_target(spark, sf_dir, cubes: bool = False):
    """A stored star of the high-water-mark staging, and the staging that upserts would leave."""
    per_run = materialize(sync.staged_per_run(raw_records(spark, sf_dir)), "per_run")
    store = Store(spark, new_work_dir(spark, "stored_star"))
    stored_star.store_star(store, sync.above_mark(per_run).select(*_spec.STAGING_COLUMNS), given_corrections(spark, sf_dir), cubes=cubes)
    return store, sync.newest_versions(per_run).select(*_spec.STAGING_COLUMNS)


def star_catch_up(spark, sf_dir):
    """Every fact after late records and edits have reached the stored star, with what happened to it."""
    store, target = stored_star_and_target(spark, sf_dir)
    actions = stored_star.catch_up(store, target)
    facts = stored_star.labelled_facts(store).join(actions, "collision_id", "left").na.fill("kept", ["action"])
    return facts.select(
        "accident_id", "collision_id", "action", "timestamp_id", "n_vehicles", "n_victims", "n_injured", "n_killed",
        "vehicle_type", "contributing_factor",
    )


def cube_catch_up(spark, sf_dir):
    """The cells of the four stored cubes that change when late records and edits reach the star."""
    store, target = stored_star_and_target(spark, sf_dir, cubes=True)
    before = store.snapshot()
    stored_star.catch_up(store, target)
    return stored_cubes.changed_cells(before, store.snapshot())


def relabel_star(spark, sf_dir):
    """Every stored fact with its labels after the newest saved corrections have reached it, and whether they changed."""
    store = Store(spark, new_work_dir(spark, "stored_star"))
    stored_star.store_star(store, staging(spark, sf_dir), given_corrections(spark, sf_dir))
    changed = stored_star.relabel(store, review.newest_corrections(read_table(spark, sf_dir, "correction_versions")))
    facts = stored_star.slot_labels(store).join(changed.withColumn("changed", F.lit(True)), "collision_id", "left").na.fill(False, ["changed"])
    return facts.select("collision_id", "changed", "vehicle_types", "contributing_factors")


def warehouse_run_log(spark, sf_dir):
    """The log of one warehouse run per sync run, from an empty store."""
    raw = raw_records(spark, sf_dir)
    store = Store(spark, new_work_dir(spark, "runs"))
    stored_star.start_runs(store, given_corrections(spark, sf_dir))
    stored_star.run_syncs(store, raw)
    return stored_star.run_log(store)


def compact_staging(spark, sf_dir, open_after: int = 28):
    """Staging for a reader that opened it after one run, and for a new one, both after the runs' files were merged."""
    raw, run = raw_records(spark, sf_dir), F.col(_spec.FETCH_BATCH)
    store = Store(spark, new_work_dir(spark, "staging_runs"))
    sync.store_runs(store, raw.where(run <= open_after))
    earlier = store.snapshot()
    sync.store_runs(store, raw)
    sync.compact_runs(store)
    store.remove_unneeded(earlier)
    readers = {"earlier": earlier, "new": store.snapshot()}
    found = [sync.read_stored(s).select(F.lit(name).alias("reader"), "*") for name, s in readers.items()]
    return found[0].unionByName(found[1])


def published_figure_changes(spark, sf_dir):
    """How each sync run changed the accidents, injured and killed of each year."""
    return sync.published_figure_changes(sync.staged_per_run(raw_records(spark, sf_dir)))


def foreign_key_check(spark, sf_dir, split_run: int = 28):
    """Facts of two loads whose dimension rows are missing when the dimensions are those of the first load."""
    staged_runs = materialize(sync.high_water_mark_staging(raw_records(spark, sf_dir)), "hwm")
    given = given_corrections(spark, sf_dir), given_label_dimensions(spark, sf_dir)
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "restored"))
    warehouse.load_staged(wh, staged_runs.where(F.col(_spec.FETCH_BATCH) <= split_run), *given, "1")
    backup = wh.dimension_batches()
    warehouse.load_staged(wh, staged_runs.where(F.col(_spec.FETCH_BATCH) > split_run), *given, "2")
    restored = wh.dimensions(backup)
    return quality.foreign_key_check(
        wh.fact(), restored["dim_timestamps"], restored["dim_addresses"], restored["dim_coordinates"], restored["dim_labels"]
    )


def missed_late_records(spark, sf_dir):
    """Current records the high-water-mark staging never took or holds in an old version."""
    raw = raw_records(spark, sf_dir)
    return sync.missed_late_records(stage_records(raw), sync.high_water_mark_staging(raw))


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

from collistar import spec as _spec
from collistar.functions import duckdb_text as _d
from collistar.plans.staging import STAGING_SQL as _STAGING
from collistar.plans.star import STAR_SQL as _STAR

_WITH_STAR = f"WITH {_STAGING}, {_STAR}"
_STAGED = ", ".join(_spec.STAGING_COLUMNS)
_RAW = ", ".join(_spec.RAW_COLUMNS)


def _cube(select: str, dims: str, source: str) -> str:
    return f"{_WITH_STAR} SELECT {select}, count(*)::BIGINT AS number_of_accidents FROM {source} GROUP BY CUBE ({dims})"


SOURCE_PROJECTION_SQL = "SELECT " + ", ".join(
    f"{_spec.RAW_NAME.get(c, c)} AS {c}" for c in _spec.STAGING_COLUMNS
) + " FROM crash_records"

INFORMATIVE_SLOT_FILTER_SQL = (
    f"SELECT {_RAW} FROM crash_records WHERE ("
    + " OR ".join(f"coalesce({c} <> 'Unspecified', false)" for c in _spec.FACTOR_SLOTS)
    + ") AND ("
    + " OR ".join(f"coalesce({_spec.RAW_NAME.get(c, c)} <> 'UNKNOWN', false)" for c in _spec.VEHICLE_SLOTS)
    + ")"
)

VALID_COORDINATES_FILTER_SQL = (
    f"SELECT {_RAW} FROM crash_records WHERE coalesce({_d.parse_double('latitude', None)} <> 0 "
    f"AND {_d.parse_double('longitude', None)} <> 0, false)"
)

CLEAN_STRINGS_SQL = "SELECT " + ", ".join(
    _d.clean(c) + f" AS {c}" if c in _spec.TEXT_COLUMNS_RAW else c for c in _spec.RAW_COLUMNS
) + " FROM crash_records"

COERCE_INT_SQL = (
    "SELECT fetch_batch, fetched_at, collision_id, "
    + f"{_d.parse_int('zip_code', '-1')} AS zip_code, "
    + ", ".join(f"{_d.parse_int(c, '0')} AS {c}" for c in _spec.COUNTS)
    + " FROM crash_records"
)

COERCE_FLOAT_SQL = (
    "SELECT fetch_batch, fetched_at, collision_id, "
    f"{_d.parse_double('latitude')} AS latitude, {_d.parse_double('longitude')} AS longitude FROM crash_records"
)

LATEST_VERSIONS_SQL = f"WITH {_STAGING} SELECT id, {_RAW} FROM chosen"

STAGING_SQL_SELECT = f"WITH {_STAGING} SELECT {_STAGED} FROM staging"

ZIP_PREFIX_FILTER_SQL = f"WITH {_STAGING} SELECT {_STAGED} FROM staging WHERE regexp_matches(CAST(zip_code AS VARCHAR), '^[0-9]')"

MISSING_SLOT_ROWS_SQL = (
    f"WITH {_STAGING} SELECT collision_id, {', '.join(_spec.FACTOR_SLOTS)} FROM staging "
    "WHERE contributing_factor_vehicle_1 = ''"
)

VEHICLE_COUNT_SQL = f"{_WITH_STAR} SELECT collision_id, n_vehicles FROM fact"

CASUALTY_TOTALS_SQL = f"{_WITH_STAR} SELECT collision_id, n_injured, n_killed, n_victims FROM fact"

CASUALTY_TOTALS_PERSONS_SQL = (
    f"WITH {_STAGING} SELECT collision_id, number_of_persons_injured AS n_injured, "
    "number_of_persons_killed AS n_killed, "
    "CAST(number_of_persons_injured + number_of_persons_killed AS INTEGER) AS n_victims FROM staging"
)

TABLE_STATS_SQL = (
    f"WITH {_STAGING} SELECT count(*)::BIGINT AS row_count, count(collision_id)::BIGINT AS id_count, "
    "max(collision_id) AS max_id FROM staging"
)

SURROGATE_KEYS_SQL = (
    f"WITH {_STAGING} SELECT collision_id, row_number() OVER (ORDER BY collision_id) AS surrogate_key FROM staging"
)

TIME_DIMENSION_SQL = (
    f"{_WITH_STAR} SELECT DISTINCT timestamp_id, hour, day, month, year, date_obj FROM fact"
)

SLOT_VOCABULARY_SQL = f"{_WITH_STAR} SELECT g AS slot_group, v AS value FROM vocab"

SLOT_UNION_DISTINCT_SQL = f"{_WITH_STAR} SELECT DISTINCT g AS slot_group, v AS value FROM slots"

PENDING_CORRECTIONS_SQL = (
    f"{_WITH_STAR} SELECT g AS slot_group, v AS original FROM vocab "
    "WHERE NOT EXISTS (SELECT 1 FROM corr WHERE corr.g = vocab.g AND corr.original = vocab.v)"
)

_GIVEN = """
corr AS (SELECT 'factor' AS g, line_no, original, corrected FROM factor_corrections
         UNION ALL SELECT 'vehicle' AS g, line_no, original, corrected FROM vehicle_corrections),
firsts AS (SELECT g, original, corrected, line_no,
           row_number() OVER (PARTITION BY g, original ORDER BY line_no) AS rn FROM corr),
deciding AS (SELECT g, original, corrected, line_no,
             CASE WHEN corrected IS NULL OR corrected = '' THEN original ELSE corrected END AS label
             FROM firsts WHERE rn = 1),
line_labels AS (SELECT g, line_no, CASE WHEN corrected IS NULL OR corrected = '' THEN original ELSE corrected END AS label
                FROM corr),
label_dim AS (SELECT g, label, row_number() OVER (PARTITION BY g ORDER BY min(line_no)) AS label_id
              FROM line_labels GROUP BY g, label)"""

APPLY_CORRECTIONS_SQL = f"WITH {_GIVEN} SELECT g AS slot_group, original, label FROM deciding"

LABEL_DIMENSION_SQL = f"WITH {_GIVEN} SELECT g AS slot_group, label, label_id FROM label_dim"

LABEL_KEY_MAP_SQL = (
    f"WITH {_GIVEN} SELECT d.g AS slot_group, d.original, l.label_id FROM deciding d "
    "JOIN label_dim l ON l.g = d.g AND l.label = d.label"
)

CORRECTION_CHAIN_REPORT_SQL = (
    f"WITH {_GIVEN} SELECT a.g AS slot_group, a.line_no, a.original, a.corrected, b.corrected AS next_corrected "
    "FROM deciding a JOIN deciding b ON a.g = b.g AND a.corrected = b.original "
    "WHERE a.corrected IS NOT NULL AND a.corrected <> '' AND b.corrected IS NOT NULL AND b.corrected <> '' "
    "AND b.corrected <> b.original"
)

CUBE_TIME_BOROUGH_SQL = _cube("year, month, borough", "year, month, borough", "fact")

CUBE_VEHICLE_FACTOR_SQL = _cube(
    "v.label AS vehicle_type, f.label AS contributing_factor",
    "v.label, f.label",
    "fact JOIN labels v ON v.g = 'vehicle' AND v.label_id = fact.vehicle1_id "
    "JOIN labels f ON f.g = 'factor' AND f.label_id = fact.contributing_factor1_id",
)

CUBE_FACTOR_BOROUGH_SQL = _cube(
    "f.label AS contributing_factor, borough",
    "f.label, borough",
    "fact JOIN labels f ON f.g = 'factor' AND f.label_id = fact.contributing_factor1_id",
)

CUBE_TIME_VEHICLE_SQL = _cube(
    "year, month, day, hour, v.label AS vehicle_type",
    "year, month, day, hour, v.label",
    "fact JOIN labels v ON v.g = 'vehicle' AND v.label_id = fact.vehicle1_id",
)

CASUALTIES_OVER_TIME_SQL = (
    f"{_WITH_STAR} SELECT make_timestamp(year, 1, 1, 0, 0, 0) AS time, sum(n_victims)::BIGINT AS victims, "
    "sum(n_injured)::BIGINT AS injured, sum(n_killed)::BIGINT AS killed FROM fact GROUP BY 1"
)

ACCIDENTS_BY_TIME_UNIT_SQL = (
    f"{_WITH_STAR} SELECT year AS time_unit, count(*)::BIGINT AS accidents_count FROM fact "
    "WHERE date_obj BETWEEN TIMESTAMP '2011-04-30 00:00:00' AND TIMESTAMP '2026-04-28 00:00:00' GROUP BY 1"
)

_ANY_VEHICLE = (
    "fact JOIN labels v ON v.g = 'vehicle' AND ("
    + " OR ".join(f"v.label_id = fact.vehicle{i}_id" for i in range(1, 6))
    + ")"
)
_ANY_FACTOR = (
    "fact JOIN labels f ON f.g = 'factor' AND ("
    + " OR ".join(f"f.label_id = fact.contributing_factor{i}_id" for i in range(1, 6))
    + ")"
)

_SHARE = (
    f"{_WITH_STAR}, pairs AS (SELECT v.label AS vehicle_type FROM {_ANY_VEHICLE}), "
    "counted AS (SELECT vehicle_type, count(*)::BIGINT AS count FROM pairs GROUP BY 1) "
    "SELECT vehicle_type, count, CAST(CAST((20000 * count + (SELECT count(*) FROM pairs)) "
    "// (2 * (SELECT count(*) FROM pairs)) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS percent FROM counted"
)

VEHICLE_TYPE_SHARE_SQL = _SHARE

TOP_VEHICLE_TYPES_SQL = f"SELECT * FROM ({_SHARE}) ORDER BY count DESC, vehicle_type LIMIT 10"

ANY_SLOT_JOIN_SQL = f"{_WITH_STAR} SELECT accident_id, v.label_id AS vehicle_id, v.label AS vehicle_type FROM {_ANY_VEHICLE}"

STAR_JOIN_SQL = (
    f"{_WITH_STAR} SELECT accident_id, year, month, day, hour, borough, v.label AS vehicle_type FROM fact "
    "JOIN labels v ON v.g = 'vehicle' AND v.label_id = fact.vehicle1_id"
)

CASUALTIES_BY_FACTOR_SQL = (
    f"{_WITH_STAR} SELECT f.label AS contributing_factor, sum(n_injured)::BIGINT AS injured, "
    f"sum(n_killed)::BIGINT AS killed FROM {_ANY_FACTOR} GROUP BY 1"
)

PRIMARY_FACTOR_FREQUENCY_SQL = (
    f"{_WITH_STAR} SELECT f.label AS contributing_factor, count(*)::BIGINT AS frequency FROM fact "
    "JOIN labels f ON f.g = 'factor' AND f.label_id = fact.contributing_factor1_id GROUP BY 1"
)

CASUALTIES_BY_STREET_SQL = (
    f"{_WITH_STAR} SELECT on_street_name AS on_street, sum(n_injured)::BIGINT AS injured, "
    "sum(n_killed)::BIGINT AS killed FROM fact WHERE on_street_name <> '' GROUP BY 1"
)

CASUALTIES_BY_BOROUGH_SQL = (
    f"{_WITH_STAR} SELECT borough, sum(n_injured)::BIGINT AS injured, sum(n_killed)::BIGINT AS killed "
    "FROM fact GROUP BY 1"
)

KILLED_PER_YEAR_SQL = (
    f"{_WITH_STAR} SELECT year, sum(n_killed)::BIGINT AS killed FROM fact GROUP BY 1 ORDER BY year LIMIT 50"
)

FACT_PREVIEW_SQL = (
    f"{_WITH_STAR} SELECT collision_id, n_vehicles, n_victims, n_injured, n_killed, timestamp_id, "
    "hour, day, month, year FROM fact ORDER BY collision_id LIMIT 50"
)



APPROX_TOP_STREETS_SQL = (
    f"WITH {_STAGING} SELECT on_street_name AS on_street, count(*)::DOUBLE AS collisions FROM staging "
    "WHERE on_street_name <> '' GROUP BY 1 ORDER BY collisions DESC, on_street LIMIT 20"
)


# Ranges of the feed.


def api_range_scan(spark, sf_dir, lower: int = 0):
    """The feed read in collision_id ranges of 30,000 from ``lower``, filtered at the source."""
    pages = new_work_dir(spark, "pages")
    feed.write_pages(raw_records(spark, sf_dir), pages)
    return feed.read_ranges(spark, pages, lower)


API_RANGE_SCAN_SQL = (
    f"WITH {_STAGING} SELECT "
    + ", ".join(f"{_spec.RAW_NAME.get(c, c)} AS {c}" for c in _spec.STAGING_COLUMNS)
    + " FROM raw WHERE id >= 0 AND ("
    + " OR ".join(f"coalesce({c} <> 'Unspecified', false)" for c in _spec.FACTOR_SLOTS)
    + ") AND ("
    + " OR ".join(f"coalesce({_spec.RAW_NAME.get(c, c)} <> 'UNKNOWN', false)" for c in _spec.VEHICLE_SLOTS)
    + f") AND coalesce({_d.parse_double('latitude', None)} <> 0 AND {_d.parse_double('longitude', None)} <> 0, false)"
)


# Reference SQL for the remaining jobs.

from collistar.plans.staging import RUN_STAGING_SQL as _RUN_STAGING
from collistar.plans.staging import source_filter_sql as _source_filter
from collistar.plans.staging import typed_sql as _typed

_FACT_SELECT = ", ".join(_spec.FACT_COLUMNS)

NORMALIZE_RECORDS_SQL = (
    f"SELECT fetch_batch, fetched_at, {_typed(_d.parse_long('collision_id'))} FROM crash_records"
)

REJECT_QUARANTINE_SQL = f"""WITH {_STAGING},
no_id AS (SELECT DISTINCT {_RAW} FROM raw WHERE id IS NULL AND {_source_filter()}),
conflicts AS (SELECT DISTINCT {_RAW} FROM tied JOIN versions USING (id) WHERE versions.n > 1)
SELECT collision_id, fetched_at, crash_date, crash_time, 'bad_id' AS reason FROM no_id
UNION ALL SELECT collision_id, fetched_at, crash_date, crash_time, 'conflict' FROM conflicts
UNION ALL SELECT raw_id, fetched_at, raw_date, raw_time,
  CASE WHEN crash_date IS NULL THEN 'bad_date' ELSE 'bad_time' END FROM typed
  WHERE crash_date IS NULL OR crash_time IS NULL"""

_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
    for c in _spec.SOURCE_FIELDS
)

RECORD_EDIT_HISTORY_SQL = f"""WITH raw AS (SELECT *, {_d.parse_long('collision_id')} AS id FROM crash_records),
batches AS (SELECT id, min(fetch_batch) AS first_batch, max(fetch_batch) AS last_batch FROM raw
            WHERE id IS NOT NULL GROUP BY id),
versions AS (SELECT DISTINCT id, {', '.join(_spec.SOURCE_FIELDS)} FROM raw WHERE id IS NOT NULL)
SELECT v.id AS collision_id, CAST(count(*) AS INTEGER) AS versions, any_value(b.first_batch) AS first_batch,
       any_value(b.last_batch) AS last_batch,
       list_sort(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) AS changed_fields
FROM versions v JOIN batches b USING (id) GROUP BY v.id HAVING count(*) >= 2"""

CASE_VARIANT_LABELS_SQL = f"""{_WITH_STAR},
uses AS (SELECT g, v, count(*)::BIGINT AS uses FROM slots WHERE v <> '' GROUP BY g, v),
folded AS (SELECT g, v, lower(v) AS f, uses, count(*) OVER (PARTITION BY g, lower(v)) AS variants FROM uses)
SELECT g AS slot_group, v AS value, f AS folded, uses FROM folded WHERE variants > 1"""

APPLY_CORRECTIONS_DEFAULT_SQL = f"""{_WITH_STAR},
deciding AS (SELECT g, original, corrected FROM (SELECT g, original, corrected,
             row_number() OVER (PARTITION BY g, original ORDER BY line_no) AS rn FROM corr) WHERE rn = 1)
SELECT vocab.g AS slot_group, vocab.v AS original, deciding.original IS NOT NULL AS found,
  CASE WHEN deciding.original IS NULL THEN NULL
       WHEN deciding.corrected IS NULL OR deciding.corrected = ''
       THEN CASE vocab.g WHEN 'factor' THEN 'Unspecified' ELSE 'Unknown' END
       ELSE deciding.corrected END AS label
FROM vocab LEFT JOIN deciding ON deciding.g = vocab.g AND deciding.original = vocab.v"""

_MERGED_LINES = """
new_lines AS (SELECT g, v AS original FROM vocab
              WHERE NOT EXISTS (SELECT 1 FROM corr WHERE corr.g = vocab.g AND corr.original = vocab.v)),
line_max AS (SELECT g, max(line_no) AS m FROM corr GROUP BY g),
merged_lines AS (SELECT g, line_no, original, corrected FROM corr
                 UNION ALL SELECT n.g, coalesce(line_max.m, 0)
                   + row_number() OVER (PARTITION BY n.g ORDER BY lower(n.original), n.original),
                   n.original, NULL FROM new_lines n LEFT JOIN line_max USING (g))"""

CORRECTIONS_MERGE_SQL = (
    f"{_WITH_STAR}, {_MERGED_LINES} SELECT g AS slot_group, line_no, original, corrected FROM merged_lines"
)

DIMENSION_UPSERT_SQL = f"""{_WITH_STAR}, {_MERGED_LINES},
given AS (SELECT 'factor' AS g, contributing_factor_id AS label_id, contributing_factor AS label FROM dim_contributing_factors
          UNION ALL SELECT 'vehicle', vehicle_id, vehicle_type FROM dim_vehicles),
merged_labels AS (SELECT g, CASE WHEN corrected IS NULL OR corrected = '' THEN original ELSE corrected END AS label,
                  min(line_no) AS first_line FROM merged_lines GROUP BY 1, 2),
new_labels AS (SELECT * FROM merged_labels m
               WHERE NOT EXISTS (SELECT 1 FROM given WHERE given.g = m.g AND given.label = m.label)),
maxes AS (SELECT g, max(label_id) AS m FROM given GROUP BY g)
SELECT g AS slot_group, label_id, label FROM given
UNION ALL SELECT n.g, coalesce(maxes.m + 1, 0) + row_number() OVER (PARTITION BY n.g ORDER BY n.first_line) - 1, n.label
FROM new_labels n LEFT JOIN maxes USING (g)"""

_GIVEN_KEYS = """
gcorr AS (SELECT 'factor' AS g, line_no, original, corrected FROM factor_corrections
          UNION ALL SELECT 'vehicle' AS g, line_no, original, corrected FROM vehicle_corrections),
gline AS (SELECT g, line_no, original,
          CASE WHEN corrected IS NULL OR corrected = '' THEN original ELSE corrected END AS label FROM gcorr),
gdim AS (SELECT g, label, row_number() OVER (PARTITION BY g ORDER BY min(line_no)) AS label_id FROM gline GROUP BY g, label),
gfirst AS (SELECT g, original, label, row_number() OVER (PARTITION BY g, original ORDER BY line_no) AS rn FROM gline),
gkeys AS (SELECT f.g, f.original, d.label_id FROM gfirst f JOIN gdim d USING (g, label) WHERE f.rn = 1 AND f.original <> '')"""


def _given_key_joins() -> tuple[str, str]:
    joins, keys = [], []
    for g, cols, prefix in (("factor", _spec.FACTOR_SLOTS, "contributing_factor"), ("vehicle", _spec.VEHICLE_SLOTS, "vehicle")):
        for i, c in enumerate(cols, 1):
            a = f"gk_{g[0]}{i}"
            joins.append(f"LEFT JOIN gkeys {a} ON {a}.g = '{g}' AND {a}.original = fact.{c}")
            keys.append(f"{a}.label_id AS {prefix}{i}_id")
    return " ".join(joins), ", ".join(keys)


_GJOINS, _GKEYS = _given_key_joins()
_NON_KEY = [c for c in _spec.FACT_COLUMNS if not (c.endswith("_id") and c[:-3][-1].isdigit())]

SLOT_LOOKUP_SQL = (
    f"{_WITH_STAR}, {_GIVEN_KEYS}, gfact AS (SELECT fact.collision_id, {_GKEYS} FROM staging fact {_GJOINS}) "
    "SELECT collision_id, " + ", ".join(f"contributing_factor{i}_id" for i in range(1, 6)) + ", "
    + ", ".join(f"vehicle{i}_id" for i in range(1, 6)) + " FROM gfact"
)

FACT_BUILD_SQL = (
    f"{_WITH_STAR}, {_GIVEN_KEYS}, "
    f"gkeyed AS (SELECT fact.collision_id, {_GKEYS} FROM staging fact {_GJOINS}) "
    f"SELECT {', '.join(c if c in _NON_KEY else 'gkeyed.' + c for c in _spec.FACT_COLUMNS)} "
    "FROM fact JOIN gkeyed USING (collision_id)"
).replace("SELECT accident_id, gkeyed.collision_id", "SELECT accident_id, collision_id")

LOAD_STAR_SCHEMA_SQL = f"{_WITH_STAR} SELECT {_FACT_SELECT} FROM fact"

REBUILD_STAR_SQL = LOAD_STAR_SCHEMA_SQL


ADDRESS_DIMENSION_SQL = (
    f"{_WITH_STAR} SELECT DISTINCT address_id, borough, zip_text AS zip_code, on_street_name, "
    "cross_street_name, off_street_name FROM fact"
)

COORDINATE_DIMENSION_SQL = (
    f"{_WITH_STAR} SELECT DISTINCT coordinate_id AS coordinates_id, "
    "CAST(CAST(latitude AS VARCHAR) AS DECIMAL(9,6)) AS latitude, "
    "CAST(CAST(longitude AS VARCHAR) AS DECIMAL(9,6)) AS longitude FROM fact WHERE coordinate_id IS NOT NULL"
)

LOCATION_HEATMAP_SQL = (
    f"{_WITH_STAR} SELECT CAST(CAST(latitude AS VARCHAR) AS DECIMAL(9,6)) AS latitude, "
    "CAST(CAST(longitude AS VARCHAR) AS DECIMAL(9,6)) AS longitude, count(*)::BIGINT AS number_of_accidents "
    "FROM fact WHERE coordinate_id IS NOT NULL AND date_obj >= TIMESTAMP '2020-02-01 00:00:00' "
    "AND date_obj <= TIMESTAMP '2020-02-29 00:00:00' GROUP BY 1, 2"
)

STREAMING_STAGING_SQL = STAGING_SQL_SELECT

_MONTHS = (
    "SELECT CAST(date_trunc('month', crash_date) AS DATE) AS month, count(*)::BIGINT AS collisions, "
    "sum(n_victims)::BIGINT AS victims, sum(n_injured)::BIGINT AS injured, sum(n_killed)::BIGINT AS killed "
    "FROM fact JOIN staging USING (collision_id) GROUP BY 1"
)

STREAMING_CASUALTIES_BY_MONTH_SQL = f"{_WITH_STAR} {_MONTHS}"

CONSTRAINT_CHECK_SQL = f"""WITH rows AS (SELECT DISTINCT {_typed(_d.parse_long('collision_id'))}
  FROM (SELECT DISTINCT * FROM crash_records) WHERE {_source_filter()}),
valid AS (SELECT * FROM rows WHERE collision_id IS NOT NULL AND crash_date IS NOT NULL AND crash_time IS NOT NULL),
lengths AS ({" UNION ALL ".join(f"SELECT collision_id, '{c}' AS column_name, length({c}) AS len FROM valid" for c in _spec.TEXT_COLUMNS)})
SELECT 'duplicate_key' AS rule, collision_id, NULL AS column_name, count(*)::BIGINT AS amount FROM valid
  GROUP BY collision_id HAVING count(*) > 1
UNION ALL SELECT 'too_long', collision_id, column_name, max(len)::BIGINT FROM lengths WHERE len > 255
  GROUP BY collision_id, column_name"""

_HWM = f"""{_RUN_STAGING},
run_max AS (SELECT fetch_batch, max(collision_id) AS m FROM run_staging GROUP BY fetch_batch),
marks AS (SELECT fetch_batch, max(m) OVER (ORDER BY fetch_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM run_max),
hwm AS (SELECT run_staging.* FROM run_staging JOIN marks USING (fetch_batch)
        WHERE marks.mark IS NULL OR run_staging.collision_id > marks.mark)"""

INCREMENTAL_EXTRACT_SQL = f"WITH {_HWM} SELECT {_STAGED} FROM hwm"

# The star of the staging that upserts leave: each id's newest version that passed.
_UPSERTED_STAR = f"""{_HWM},
staging AS (SELECT * FROM run_staging QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY fetch_batch DESC) = 1),
{_STAR}"""

STAR_CATCH_UP_SQL = f"""WITH {_UPSERTED_STAR},
stored AS (SELECT *, row_number() OVER (ORDER BY collision_id) AS stored_id FROM hwm),
compared AS (SELECT s.collision_id, h.stored_id, CASE WHEN h.collision_id IS NULL THEN 'inserted'
    WHEN row({", ".join("s." + c for c in _spec.STAGING_COLUMNS)}) IS DISTINCT FROM row({", ".join("h." + c for c in _spec.STAGING_COLUMNS)})
    THEN 'updated' ELSE 'kept' END AS action FROM staging s LEFT JOIN stored h ON h.collision_id = s.collision_id)
SELECT coalesce(c.stored_id, (SELECT count(*) FROM stored) + row_number() OVER (PARTITION BY c.stored_id IS NULL ORDER BY collision_id)) AS accident_id,
       collision_id, c.action, timestamp_id, n_vehicles, n_victims, n_injured, n_killed, v.label AS vehicle_type, f.label AS contributing_factor
FROM fact JOIN compared c USING (collision_id)
LEFT JOIN labels v ON v.g = 'vehicle' AND v.label_id = fact.vehicle1_id
LEFT JOIN labels f ON f.g = 'factor' AND f.label_id = fact.contributing_factor1_id"""

_CUBE_COLUMNS = ("year", "month", "day", "hour", "borough", "vehicle_type", "contributing_factor")


def _cube_cells(star: str) -> str:
    """All cells of the four cubes over a star given as CTEs."""
    wide = f"""{star}, wide AS (SELECT fact.*, v.label AS vehicle_type, f.label AS contributing_factor FROM fact
        LEFT JOIN labels v ON v.g = 'vehicle' AND v.label_id = fact.vehicle1_id
        LEFT JOIN labels f ON f.g = 'factor' AND f.label_id = fact.contributing_factor1_id)"""
    cubes = []
    for name, dims in stored_cubes.CUBES.items():
        columns = ", ".join(c if c in dims else f"NULL AS {c}" for c in _CUBE_COLUMNS)
        cubes.append(f"SELECT '{name}' AS cube, {columns}, count(*) AS n FROM wide "
                     f"WHERE {' AND '.join(f'{d} IS NOT NULL' for d in dims)} GROUP BY CUBE ({', '.join(dims)})")
    return f"SELECT * FROM (WITH {wide} {' UNION ALL '.join(cubes)})"


CUBE_CATCH_UP_SQL = f"""WITH before AS ({_cube_cells(f"{_HWM}, staging AS (SELECT * FROM hwm), {_STAR}")}),
after AS ({_cube_cells(_UPSERTED_STAR)})
SELECT cube, {", ".join(_CUBE_COLUMNS)}, CAST(sum(b) AS BIGINT) AS accidents_before, CAST(sum(a) AS BIGINT) AS accidents_after
FROM (SELECT * EXCLUDE (n), n AS b, 0 AS a FROM before UNION ALL SELECT * EXCLUDE (n), 0, n FROM after)
GROUP BY ALL HAVING sum(a) <> sum(b)"""


def _relabelled(group: str, table: str) -> str:
    """A list of the labels of five slots by ``table`` (original, label), null for a blank slot."""
    labels = ", ".join(
        f"CASE WHEN s.{c} <> '' THEN coalesce((SELECT label FROM {table} t WHERE t.g = '{group}' AND t.original = s.{c}), s.{c}) END"
        for c in _spec.GROUPS[group]
    )
    return f"[{labels}]"


RELABEL_STAR_SQL = f"""WITH {_STAGING}, {_GIVEN},
reviewed AS (SELECT slot_group AS g, original, coalesce(nullif(corrected, ''), original) AS label,
             row_number() OVER (PARTITION BY slot_group, original ORDER BY entry_id) AS rn FROM correction_versions c
             WHERE version = (SELECT max(version) FROM correction_versions m WHERE m.slot_group = c.slot_group)),
renewed AS (SELECT g, original, label FROM reviewed WHERE rn = 1
            UNION ALL SELECT g, original, label FROM deciding WHERE g NOT IN (SELECT g FROM reviewed)),
relabelled AS (SELECT collision_id, {_relabelled("vehicle", "deciding")} AS v0, {_relabelled("factor", "deciding")} AS f0,
               {_relabelled("vehicle", "renewed")} AS v1, {_relabelled("factor", "renewed")} AS f1 FROM staging s)
SELECT collision_id, v0 IS DISTINCT FROM v1 OR f0 IS DISTINCT FROM f1 AS changed, v1 AS vehicle_types, f1 AS contributing_factors FROM relabelled"""

COMPACT_STAGING_SQL = f"""WITH {_RUN_STAGING}
SELECT 'earlier' AS reader, {_STAGED} FROM (SELECT * FROM run_staging WHERE fetch_batch <= 28)
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY fetch_batch DESC) = 1
UNION ALL SELECT 'new', {_STAGED} FROM (SELECT * FROM run_staging
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY fetch_batch DESC) = 1)"""

_INJURED, _KILLED = (" + ".join(columns) for columns in (_spec.INJURED, _spec.KILLED))

PUBLISHED_FIGURE_CHANGES_SQL = f"""WITH {_RUN_STAGING},
runs AS (SELECT DISTINCT fetch_batch AS run FROM run_staging),
held AS (SELECT run, run_staging.* FROM runs JOIN run_staging ON fetch_batch <= run
         QUALIFY row_number() OVER (PARTITION BY run, collision_id ORDER BY fetch_batch DESC) = 1),
years AS (SELECT run, year FROM runs, (SELECT DISTINCT year(crash_date) AS year FROM run_staging)),
figures AS (SELECT y.run, y.year, count(collision_id) AS accidents, coalesce(sum({_INJURED}), 0) AS injured, coalesce(sum({_KILLED}), 0) AS killed
            FROM years y LEFT JOIN held h ON h.run = y.run AND year(h.crash_date) = y.year GROUP BY y.run, y.year),
steps AS (SELECT *, {", ".join(f"{c} - lag({c}, 1, 0) OVER (PARTITION BY year ORDER BY run) AS {c}_change" for c in ("accidents", "injured", "killed"))} FROM figures)
SELECT CAST(run AS INTEGER) AS fetch_batch, CAST(year AS INTEGER) AS year,
       {", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in ("accidents", "injured", "killed", "accidents_change", "injured_change", "killed_change"))}
FROM steps WHERE accidents_change <> 0 OR injured_change <> 0 OR killed_change <> 0"""

FOREIGN_KEY_CHECK_SQL = f"""WITH {_HWM}, staging AS (SELECT * FROM hwm), {_STAR},
early AS (SELECT collision_id FROM hwm WHERE fetch_batch <= 28),
early_slots AS (SELECT g, v FROM (SELECT collision_id, unnest([{", ".join(f"{{'g': '{g}', 'v': {c}}}" for g, cols in _spec.GROUPS.items() for c in cols)}], recursive := true) FROM hwm)
                WHERE collision_id IN (SELECT * FROM early)),
known_labels AS (SELECT 'factor' AS g, contributing_factor AS label FROM dim_contributing_factors
                 UNION SELECT 'vehicle', vehicle_type FROM dim_vehicles
                 UNION SELECT g, coalesce(nullif(corrected, ''), original) FROM corr
                 UNION SELECT g, v FROM early_slots WHERE v <> '' AND NOT EXISTS (SELECT 1 FROM corr WHERE corr.g = early_slots.g AND corr.original = v)),
keys AS (
  SELECT collision_id, 'timestamp_id' AS key_column, CAST(timestamp_id AS VARCHAR) AS k, timestamp_id IN (SELECT timestamp_id FROM fact JOIN early USING (collision_id)) AS known FROM fact
  UNION ALL SELECT collision_id, 'address_id', address_id, address_id IN (SELECT address_id FROM fact JOIN early USING (collision_id)) FROM fact
  UNION ALL SELECT collision_id, 'coordinate_id', CAST(coordinate_id AS VARCHAR),
    coordinate_id IN (SELECT coordinate_id FROM fact JOIN early USING (collision_id) WHERE coordinate_id IS NOT NULL) FROM fact
  {" ".join(f"UNION ALL SELECT collision_id, '{c}', l.label, EXISTS (SELECT 1 FROM known_labels n WHERE n.g = '{g}' AND n.label = l.label) "
            f"FROM fact LEFT JOIN labels l ON l.g = '{g}' AND l.label_id = fact.{c}" for g, keys in _SLOT_KEYS.items() for c in keys)})
SELECT key_column, count(k) AS facts, count(k) FILTER (NOT known) AS orphans, count(DISTINCT k) FILTER (NOT known) AS missing_keys,
       min(collision_id) FILTER (k IS NOT NULL AND NOT known) AS first_collision_id FROM keys GROUP BY key_column"""

_MINUTE = "(epoch(crash_date) // 60 + CAST(substr(crash_time, 1, 2) AS INTEGER) * 60 + CAST(substr(crash_time, 4, 2) AS INTEGER))::BIGINT"

FOLLOW_ON_CRASHES_SQL = f"""{_WITH_STAR},
spots AS (SELECT collision_id, {_MINUTE} AS t, coordinate_id // 2000000000 AS y, coordinate_id % 2000000000 AS x
          FROM fact JOIN staging USING (collision_id) WHERE coordinate_id IS NOT NULL),
pairs AS (SELECT b.collision_id, b.t - a.t AS minutes, a.collision_id AS previous FROM spots b JOIN spots a
          ON b.t - a.t BETWEEN 1 AND 120 AND abs(b.y - a.y) <= 10000 AND abs(b.x - a.x) <= 10000)
SELECT collision_id, count(*)::BIGINT AS earlier, (min(row(minutes, previous)))[2] AS previous_id, CAST(min(minutes) AS INTEGER) AS minutes
FROM pairs GROUP BY collision_id"""

_HWM_SLOTS = " UNION ALL ".join(f"SELECT fetch_batch, '{g}' AS g, {c} AS v FROM hwm" for g, cols in _spec.GROUPS.items() for c in cols)

WAREHOUSE_RUN_LOG_SQL = f"""WITH {_HWM}, {_GIVEN},
runs AS (SELECT r.fetch_batch, (SELECT max(m) FROM run_max WHERE run_max.fetch_batch < r.fetch_batch) AS mark
         FROM (SELECT DISTINCT fetch_batch FROM crash_records) r),
fetched AS (SELECT DISTINCT run_raw.* FROM run_raw JOIN runs USING (fetch_batch) WHERE id > coalesce(mark, id - 1)),
refused AS (SELECT fetch_batch FROM run_typed JOIN runs USING (fetch_batch)
            WHERE (crash_date IS NULL OR crash_time IS NULL) AND collision_id > coalesce(mark, collision_id - 1)
            UNION ALL SELECT fetch_batch FROM (SELECT DISTINCT run_tied.* FROM run_tied) JOIN run_versions USING (id, fetch_batch)
            JOIN runs USING (fetch_batch) WHERE n > 1 AND id > coalesce(mark, id - 1)),
new_lines AS (SELECT min(fetch_batch) AS fetch_batch FROM ({_HWM_SLOTS}) u
              WHERE v <> '' AND NOT EXISTS (SELECT 1 FROM corr WHERE corr.g = u.g AND corr.original = u.v) GROUP BY g, v),
entries AS (SELECT fetch_batch, mark, (SELECT count(*) FROM fetched f WHERE f.fetch_batch = runs.fetch_batch) AS fetched,
                   (SELECT count(*) FROM hwm h WHERE h.fetch_batch = runs.fetch_batch) AS staged,
                   (SELECT count(*) FROM refused r WHERE r.fetch_batch = runs.fetch_batch) AS rejected,
                   (SELECT count(*) FROM new_lines l WHERE l.fetch_batch = runs.fetch_batch) AS new_labels FROM runs)
SELECT *, CAST(sum(staged) OVER (ORDER BY fetch_batch) AS BIGINT) AS facts FROM entries"""

MISSED_LATE_RECORDS_SQL = f"""WITH {_STAGING}, {_HWM}
SELECT s.collision_id, CASE WHEN h.collision_id IS NULL THEN 'missed' ELSE 'stale' END AS reason,
       CAST(s.fetch_batch AS INTEGER) AS fetch_batch
FROM staging s LEFT JOIN hwm h ON h.collision_id = s.collision_id
WHERE h.collision_id IS NULL OR row({", ".join("s." + c for c in _spec.STAGING_COLUMNS)})
      IS DISTINCT FROM row({", ".join("h." + c for c in _spec.STAGING_COLUMNS)})"""

STAGING_UPSERT_SQL = f"""WITH {_RUN_STAGING},
ordered AS (SELECT fetch_batch, collision_id, row({_STAGED}) AS cur,
            lag(row({_STAGED})) OVER (PARTITION BY collision_id ORDER BY fetch_batch) AS prev FROM run_staging)
SELECT CAST(fetch_batch AS INTEGER) AS fetch_batch, collision_id,
       CASE WHEN prev IS NULL THEN 'insert' ELSE 'update' END AS action
FROM ordered WHERE prev IS NULL OR prev IS DISTINCT FROM cur"""

_REVIEW = "row_number() OVER (PARTITION BY g ORDER BY lower(original), original, line_no)"

CORRECTIONS_WRITE_SQL = f"""WITH {_GIVEN_KEYS}
SELECT g AS slot_group, {_REVIEW} AS line_no, original, nullif(corrected, '') AS corrected FROM gcorr"""


REFRESH_CORRECTIONS_SQL = f"""{_WITH_STAR}
SELECT g AS slot_group, row_number() OVER (PARTITION BY g ORDER BY lower(original), original, line_no NULLS LAST)
       AS line_no, original, corrected FROM merged"""

RUN_WAREHOUSE_SQL = f"""{_WITH_STAR},
given AS (SELECT 'factor' AS g, contributing_factor AS label FROM dim_contributing_factors
          UNION ALL SELECT 'vehicle', vehicle_type FROM dim_vehicles),
new_labels AS (SELECT DISTINCT g, label FROM line_label l
               WHERE NOT EXISTS (SELECT 1 FROM given WHERE given.g = l.g AND given.label = l.label)),
rejects AS ({REJECT_QUARANTINE_SQL.replace(f"WITH {_STAGING},", "WITH ", 1)})
SELECT 'staging' AS table_name, count(*)::BIGINT AS row_count FROM staging
UNION ALL SELECT 'rejects', (SELECT count(*) FROM rejects)
UNION ALL SELECT 'factor_corrections', count(*) FROM merged WHERE g = 'factor'
UNION ALL SELECT 'vehicle_corrections', count(*) FROM merged WHERE g = 'vehicle'
UNION ALL SELECT 'dim_contributing_factors',
  (SELECT count(*) FROM dim_contributing_factors) + (SELECT count(*) FROM new_labels WHERE g = 'factor')
UNION ALL SELECT 'dim_vehicles', (SELECT count(*) FROM dim_vehicles) + (SELECT count(*) FROM new_labels WHERE g = 'vehicle')
UNION ALL SELECT 'dim_timestamps', count(DISTINCT timestamp_id) FROM fact
UNION ALL SELECT 'dim_addresses', count(DISTINCT address_id) FROM fact
UNION ALL SELECT 'dim_coordinates', count(DISTINCT coordinate_id) FROM fact
UNION ALL SELECT 'fact_accidents', count(*) FROM fact"""

CORRECTIONS_HISTORY_SQL = """WITH lines AS (
  SELECT slot_group AS g, version AS v, original AS o, nullif(corrected, '') AS c,
         row_number() OVER (PARTITION BY slot_group, version, original ORDER BY entry_id) AS n FROM correction_versions),
steps AS (SELECT g, v, lag(v) OVER (PARTITION BY g ORDER BY v) AS before FROM (SELECT DISTINCT g, v FROM lines)),
new AS (SELECT g, v, o, n, c FROM lines),
old AS (SELECT g, steps.v, o, n, c FROM steps JOIN (SELECT g, v AS before, o, n, c FROM lines) USING (g, before)),
changes AS (
  SELECT new.g, new.v, new.o, new.n, 'added' AS change, NULL AS oc, new.c AS nc FROM new
  WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.g = new.g AND old.v = new.v AND old.n = new.n AND old.o IS NOT DISTINCT FROM new.o)
  UNION ALL SELECT old.g, old.v, old.o, old.n, 'removed', old.c, NULL FROM old
  WHERE NOT EXISTS (SELECT 1 FROM new WHERE old.g = new.g AND old.v = new.v AND old.n = new.n AND old.o IS NOT DISTINCT FROM new.o)
  UNION ALL SELECT old.g, old.v, old.o, old.n, 'changed', old.c, new.c FROM old JOIN new
    ON old.g = new.g AND old.v = new.v AND old.n = new.n AND old.o IS NOT DISTINCT FROM new.o
  WHERE old.c IS DISTINCT FROM new.c)
SELECT * FROM changes
UNION ALL SELECT g, v, NULL, 0, 'none', NULL, NULL FROM steps
WHERE NOT EXISTS (SELECT 1 FROM changes WHERE changes.g = steps.g AND changes.v = steps.v)"""

_SLOTS_BY_ACCIDENT = " UNION ALL ".join(
    f"SELECT collision_id, '{g}' AS g, {c} AS v FROM staging WHERE {c} <> ''" for g, cols in _spec.GROUPS.items() for c in cols
)

CORRECTION_IMPACT_SQL = f"""WITH {_STAGING}, {_GIVEN},
reviewed AS (SELECT slot_group AS g, entry_id, original, corrected FROM correction_versions c
           WHERE version = (SELECT max(version) FROM correction_versions m WHERE m.slot_group = c.slot_group)),
new_labels AS (SELECT g, original, coalesce(nullif(corrected, ''), original) AS label FROM
               (SELECT *, row_number() OVER (PARTITION BY g, original ORDER BY entry_id) AS rn FROM reviewed) WHERE rn = 1),
used AS ({_SLOTS_BY_ACCIDENT}),
both_labels AS (SELECT u.collision_id, u.g, coalesce(d.label, u.v) AS old_label, coalesce(n.label, u.v) AS new_label
                FROM used u LEFT JOIN deciding d ON d.g = u.g AND d.original = u.v
                LEFT JOIN new_labels n ON n.g = u.g AND n.original = u.v WHERE u.g IN (SELECT g FROM reviewed))
SELECT g AS slot_group, old_label, new_label, count(*)::BIGINT AS slots, count(DISTINCT collision_id)::BIGINT AS accidents
FROM both_labels WHERE old_label <> new_label GROUP BY ALL"""

_LAT = "(coordinate_id // 2000000000 - 1000000000)"
_LON = "(coordinate_id % 2000000000 - 1000000000)"

CRASH_HOTSPOTS_SQL = f"""{_WITH_STAR.replace("WITH", "WITH RECURSIVE", 1)},
cells AS (SELECT floor({_LAT} / 10000)::BIGINT AS s, floor({_LON} / 10000)::BIGINT AS w, count(*) AS n,
                 sum(n_injured) AS injured, sum(n_killed) AS killed FROM fact WHERE coordinate_id IS NOT NULL GROUP BY 1, 2),
hot AS (SELECT * FROM cells WHERE n * (SELECT count(*) FROM cells) >= 2 * (SELECT sum(n) FROM cells)),
reach AS (SELECT s, w, s AS rs, w AS rw FROM hot
          UNION SELECT h.s, h.w, r.rs, r.rw FROM reach r JOIN hot h ON abs(h.s - r.s) <= 1 AND abs(h.w - r.w) <= 1),
areas AS (SELECT s, w, min(row(rs, rw)) AS area FROM reach GROUP BY s, w)
SELECT CAST(area[1] / 100 AS DECIMAL(6,2)) AS south, CAST(area[2] / 100 AS DECIMAL(6,2)) AS west, count(*)::BIGINT AS cells,
       sum(n)::BIGINT AS accidents, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
FROM hot JOIN areas USING (s, w) GROUP BY area"""


def _votes(key: str) -> str:
    return (
        f"(SELECT {key}, b FROM places WHERE b <> '' AND {key} IS NOT NULL GROUP BY {key}, b "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, b) = 1)"
    )


INFER_MISSING_BOROUGHS_SQL = f"""{_WITH_STAR},
places AS (SELECT collision_id, upper(borough) AS b, nullif(zip_text, '-1') AS z,
                  CASE WHEN coordinate_id IS NOT NULL THEN floor({_LAT} / 1000) || '/' || floor({_LON} / 1000) END AS c FROM fact)
SELECT p.collision_id, coalesce(vz.b, vc.b) AS borough,
       CASE WHEN vz.b IS NOT NULL THEN 'zip' WHEN vc.b IS NOT NULL THEN 'position' ELSE 'none' END AS source
FROM places p LEFT JOIN {_votes("z")} vz ON vz.z = p.z LEFT JOIN {_votes("c")} vc ON vc.c = p.c WHERE p.b = ''"""

UNEMPLOYMENT_BY_REGION_SQL = f"""WITH typed AS (
  SELECT CASE WHEN regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(month AS DATE) END AS day, rgs_code,
         {", ".join(f"{_d.parse_int(c, None)} AS {c}" for c in ("stock_at_date", "entry_in_month", "exit_in_month"))}
  FROM (SELECT DISTINCT * FROM unemployment_counts)),
months AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, rgs_code, sum(stock_at_date)::BIGINT AS stock,
                  sum(entry_in_month)::BIGINT AS entries, sum(exit_in_month)::BIGINT AS exits
           FROM typed WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT m.*, m.stock - b.stock AS stock_change FROM months m
LEFT JOIN months b ON b.rgs_code IS NOT DISTINCT FROM m.rgs_code AND b.month + INTERVAL 1 YEAR = m.month"""
