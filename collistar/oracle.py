"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement runs over the input tables registered as views under their own
names. The statements live beside the code of their queries; this module only
lists them by query name for the tests.
"""

from collistar import jobs
from collistar.plans.staging import STAGE_CRASH_RECORDS_SQL

ORACLE_SQL: dict[str, str] = {
    "stage_crash_records": STAGE_CRASH_RECORDS_SQL,
    "source_projection": jobs.SOURCE_PROJECTION_SQL,
    "informative_slot_filter": jobs.INFORMATIVE_SLOT_FILTER_SQL,
    "valid_coordinates_filter": jobs.VALID_COORDINATES_FILTER_SQL,
    "clean_strings": jobs.CLEAN_STRINGS_SQL,
    "coerce_int": jobs.COERCE_INT_SQL,
    "coerce_float": jobs.COERCE_FLOAT_SQL,
    "latest_versions": jobs.LATEST_VERSIONS_SQL,
    "zip_prefix_filter": jobs.ZIP_PREFIX_FILTER_SQL,
    "missing_slot_rows": jobs.MISSING_SLOT_ROWS_SQL,
    "vehicle_count": jobs.VEHICLE_COUNT_SQL,
    "casualty_totals": jobs.CASUALTY_TOTALS_SQL,
    "casualty_totals_persons": jobs.CASUALTY_TOTALS_PERSONS_SQL,
    "table_stats": jobs.TABLE_STATS_SQL,
    "surrogate_keys": jobs.SURROGATE_KEYS_SQL,
    "time_dimension": jobs.TIME_DIMENSION_SQL,
    "slot_vocabulary": jobs.SLOT_VOCABULARY_SQL,
    "slot_union_distinct": jobs.SLOT_UNION_DISTINCT_SQL,
    "pending_corrections": jobs.PENDING_CORRECTIONS_SQL,
    "apply_corrections": jobs.APPLY_CORRECTIONS_SQL,
    "label_dimension": jobs.LABEL_DIMENSION_SQL,
    "label_key_map": jobs.LABEL_KEY_MAP_SQL,
    "correction_chain_report": jobs.CORRECTION_CHAIN_REPORT_SQL,
    "cube_time_borough": jobs.CUBE_TIME_BOROUGH_SQL,
    "cube_vehicle_factor": jobs.CUBE_VEHICLE_FACTOR_SQL,
    "cube_factor_borough": jobs.CUBE_FACTOR_BOROUGH_SQL,
    "cube_time_vehicle": jobs.CUBE_TIME_VEHICLE_SQL,
    "casualties_over_time": jobs.CASUALTIES_OVER_TIME_SQL,
    "accidents_by_time_unit": jobs.ACCIDENTS_BY_TIME_UNIT_SQL,
    "vehicle_type_share": jobs.VEHICLE_TYPE_SHARE_SQL,
    "top_vehicle_types": jobs.TOP_VEHICLE_TYPES_SQL,
    "any_slot_join": jobs.ANY_SLOT_JOIN_SQL,
    "star_join": jobs.STAR_JOIN_SQL,
    "casualties_by_factor": jobs.CASUALTIES_BY_FACTOR_SQL,
    "primary_factor_frequency": jobs.PRIMARY_FACTOR_FREQUENCY_SQL,
    "casualties_by_street": jobs.CASUALTIES_BY_STREET_SQL,
    "casualties_by_borough": jobs.CASUALTIES_BY_BOROUGH_SQL,
    "killed_per_year": jobs.KILLED_PER_YEAR_SQL,
    "fact_preview": jobs.FACT_PREVIEW_SQL,
    "approx_top_streets": jobs.APPROX_TOP_STREETS_SQL,
    "api_range_scan": jobs.API_RANGE_SCAN_SQL,
    "normalize_records": jobs.NORMALIZE_RECORDS_SQL,
    "reject_quarantine": jobs.REJECT_QUARANTINE_SQL,
    "record_edit_history": jobs.RECORD_EDIT_HISTORY_SQL,
    "case_variant_labels": jobs.CASE_VARIANT_LABELS_SQL,
    "apply_corrections_default": jobs.APPLY_CORRECTIONS_DEFAULT_SQL,
    "corrections_merge": jobs.CORRECTIONS_MERGE_SQL,
    "dimension_upsert": jobs.DIMENSION_UPSERT_SQL,
    "slot_lookup": jobs.SLOT_LOOKUP_SQL,
    "fact_build": jobs.FACT_BUILD_SQL,
    "load_star_schema": jobs.LOAD_STAR_SCHEMA_SQL,
    "rebuild_star": jobs.REBUILD_STAR_SQL,
    "address_dimension": jobs.ADDRESS_DIMENSION_SQL,
    "coordinate_dimension": jobs.COORDINATE_DIMENSION_SQL,
    "location_heatmap": jobs.LOCATION_HEATMAP_SQL,
    "constraint_check": jobs.CONSTRAINT_CHECK_SQL,
    "incremental_extract": jobs.INCREMENTAL_EXTRACT_SQL,
    "missed_late_records": jobs.MISSED_LATE_RECORDS_SQL,
    "staging_upsert": jobs.STAGING_UPSERT_SQL,
    "corrections_write": jobs.CORRECTIONS_WRITE_SQL,
    "refresh_corrections": jobs.REFRESH_CORRECTIONS_SQL,
    "run_warehouse": jobs.RUN_WAREHOUSE_SQL,
    "corrections_history": jobs.CORRECTIONS_HISTORY_SQL,
    "correction_impact": jobs.CORRECTION_IMPACT_SQL,
    "crash_hotspots": jobs.CRASH_HOTSPOTS_SQL,
    "infer_missing_boroughs": jobs.INFER_MISSING_BOROUGHS_SQL,
    "unemployment_by_region": jobs.UNEMPLOYMENT_BY_REGION_SQL,
    "star_catch_up": jobs.STAR_CATCH_UP_SQL,
    "cube_catch_up": jobs.CUBE_CATCH_UP_SQL,
    "compact_staging": jobs.COMPACT_STAGING_SQL,
    "published_figure_changes": jobs.PUBLISHED_FIGURE_CHANGES_SQL,
    "foreign_key_check": jobs.FOREIGN_KEY_CHECK_SQL,
    "follow_on_crashes": jobs.FOLLOW_ON_CRASHES_SQL,
    "relabel_star": jobs.RELABEL_STAR_SQL,
    "warehouse_run_log": jobs.WAREHOUSE_RUN_LOG_SQL,
}
