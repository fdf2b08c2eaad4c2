"""Projection, source-side filters and cleaning of raw feed records.

The filters run on raw values, before cleaning: after cleaning an empty slot is
'' and would no longer look like a missing one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collistar import spec
from collistar.functions import (
    clean_text,
    parse_clock_time,
    parse_date_prefix,
    parse_double,
    parse_int,
    parse_long,
)


def source_projection(raw: DataFrame) -> DataFrame:
    """The 28 source fields under their staging names, values unchanged.

    The feed's ``vehicle_type_code1``/``2`` become ``vehicle_type_code_1``/``2``.
    """
    return raw.select(*[F.col(spec.RAW_NAME.get(c, c)).alias(c) for c in spec.STAGING_COLUMNS])


def _raw_slot(name: str) -> str:
    return spec.RAW_NAME.get(name, name)


def informative(slots: Sequence[str], sentinel: str) -> Column:
    """True when some slot is non-null and differs exactly from ``sentinel``."""
    any_informative = F.lit(False)
    for s in slots:
        any_informative = any_informative | F.coalesce(F.col(s) != F.lit(sentinel), F.lit(False))
    return any_informative


def informative_slots_predicate(raw_names: bool = True) -> Column:
    """Some factor other than 'Unspecified' and some vehicle other than 'UNKNOWN'.

    Comparison is exact and case-sensitive; '' counts as informative, null never.
    """
    vehicles = [_raw_slot(s) for s in spec.VEHICLE_SLOTS] if raw_names else spec.VEHICLE_SLOTS
    return informative(spec.FACTOR_SLOTS, spec.FACTOR_SENTINEL) & informative(
        vehicles, spec.VEHICLE_SENTINEL
    )


def valid_coordinates_predicate() -> Column:
    """Latitude and longitude both parse as numbers and neither is zero (NaN passes)."""
    lat = parse_double("latitude", default=None)
    lon = parse_double("longitude", default=None)
    return F.coalesce((lat != 0.0) & (lon != 0.0), F.lit(False))


def informative_slot_filter(raw: DataFrame) -> DataFrame:
    """Keep raw records with an informative factor and an informative vehicle type."""
    return raw.where(informative_slots_predicate())


def valid_coordinates_filter(raw: DataFrame) -> DataFrame:
    """Keep raw records whose coordinates are present, numeric and non-zero."""
    return raw.where(valid_coordinates_predicate())


def source_filters(raw: DataFrame) -> DataFrame:
    """Both source-side filters, as the extract requests them."""
    return raw.where(informative_slots_predicate() & valid_coordinates_predicate())


def clean_strings(
    df: DataFrame, columns: Sequence[str] | None = None, default: str | None = ""
) -> DataFrame:
    """Strip surrounding Unicode white space from ``columns``; null becomes ``default``."""
    columns = list(columns) if columns is not None else spec.TEXT_COLUMNS_RAW
    return df.withColumns({c: clean_text(c, default) for c in columns})


def coerce_int(df: DataFrame, defaults: dict[str, int]) -> DataFrame:
    """Parse the given columns as 32-bit integers, each with its default."""
    return df.withColumns({c: parse_int(c, d) for c, d in defaults.items()})


def coerce_float(df: DataFrame, defaults: dict[str, float]) -> DataFrame:
    """Parse the given columns as doubles, each with its default."""
    return df.withColumns({c: parse_double(c, d) for c, d in defaults.items()})


INT_DEFAULTS = {"zip_code": spec.MISSING_ZIP, **{c: spec.MISSING_COUNT for c in spec.COUNTS}}
FLOAT_DEFAULTS = {"latitude": spec.MISSING_COORDINATE, "longitude": spec.MISSING_COORDINATE}


def normalized_columns() -> dict[str, Column]:
    """Typed staging expressions over raw field names, with the sentinel defaults."""
    exprs: dict[str, Column] = {}
    for c in spec.STAGING_COLUMNS:
        raw = _raw_slot(c)
        if c == "crash_date":
            exprs[c] = parse_date_prefix(raw)
        elif c == "crash_time":
            exprs[c] = parse_clock_time(raw)
        elif c == "collision_id":
            exprs[c] = parse_long(raw)
        elif c in INT_DEFAULTS:
            exprs[c] = parse_int(raw, INT_DEFAULTS[c])
        elif c in FLOAT_DEFAULTS:
            exprs[c] = parse_double(raw, FLOAT_DEFAULTS[c])
        else:
            exprs[c] = clean_text(raw, spec.MISSING_TEXT)
    return exprs


def normalize_records(raw: DataFrame, keep: Sequence[str] = (spec.FETCH_BATCH, spec.FETCHED_AT)) -> DataFrame:
    """Every raw record as a typed staging-shaped row; unparsable date, time or id is null."""
    exprs = normalized_columns()
    return raw.select(*keep, *[exprs[c].alias(c) for c in spec.STAGING_COLUMNS])


def zip_prefix_filter(staging: DataFrame) -> DataFrame:
    """Legacy load rule: keep staged rows whose zip code text starts with a digit."""
    return staging.where(F.col("zip_code").cast("string").rlike("^[0-9]"))


def missing_slot_rows(staging: DataFrame, slots: Sequence[str] = spec.FACTOR_SLOTS) -> DataFrame:
    """Staged rows with no first slot value, showing the id and the five slots."""
    return staging.where(F.col(slots[0]) == F.lit(spec.MISSING_TEXT)).select(
        "collision_id", *slots
    )


def filled_slots(slots: Sequence[str]) -> Column:
    """Number of slots holding a non-blank value."""
    return F.size(F.filter(F.array(*[F.col(s) for s in slots]), lambda x: x != F.lit(""))).cast(
        "int"
    )


def vehicle_count(staging: DataFrame) -> DataFrame:
    """Per staged collision, the number of filled vehicle slots."""
    return staging.select("collision_id", filled_slots(spec.VEHICLE_SLOTS).alias("n_vehicles"))


def casualty_columns(injured: Sequence[str] = spec.INJURED, killed: Sequence[str] = spec.KILLED) -> dict[str, Column]:
    """n_injured, n_killed and n_victims as sums of the given count columns.

    By default the persons count is added to its three parts, as the warehouse's
    formula does, so totals are about twice the number of people. A total that
    exceeds 32 bits comes from counts that cannot be true, and is null.
    """

    def total(cols):
        out = F.lit(0).cast("bigint")
        for c in cols:
            out = out + F.coalesce(F.col(c), F.lit(0))
        return out

    totals = {"n_injured": total(injured), "n_killed": total(killed)}
    totals["n_victims"] = totals["n_injured"] + totals["n_killed"]
    return {name: column.try_cast("int") for name, column in totals.items()}


def casualty_totals(staging: DataFrame) -> DataFrame:
    """Per staged collision: n_injured, n_killed, n_victims (persons count included)."""
    cols = casualty_columns()
    return staging.select("collision_id", *[cols[k].alias(k) for k in ("n_injured", "n_killed", "n_victims")])


def casualty_totals_persons(staging: DataFrame) -> DataFrame:
    """Legacy totals from the persons counts alone."""
    cols = casualty_columns(["number_of_persons_injured"], ["number_of_persons_killed"])
    return staging.select("collision_id", *[cols[k].alias(k) for k in ("n_injured", "n_killed", "n_victims")])
