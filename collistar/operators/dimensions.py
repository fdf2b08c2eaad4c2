"""Attribute dimensions with content-derived keys.

Keys are computed from the row itself, so the fact can carry them without a
lookup join and a rerun gives the same keys: the time key is the number
``yyyyMMddHH``, the coordinate key packs both rounded coordinates into one long,
and the address key is a hash of an unambiguous encoding of its five fields.

``first`` names a column of staging; each row then has its smallest value too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collistar import spec


def _distinct(rows: DataFrame, first: str | None) -> DataFrame:
    if first is None:
        return rows.distinct()
    return rows.groupBy(*[c for c in rows.columns if c != first]).agg(F.min(first).alias(first))


def crash_hour() -> Column:
    return F.substring("crash_time", 1, 2).cast("int")


def timestamp_key() -> Column:
    """``yyyyMMddHH`` of the crash date and hour, as a long."""
    d = F.col("crash_date")
    return (
        F.year(d).cast("bigint") * 1000000
        + F.month(d) * 10000
        + F.dayofmonth(d) * 100
        + crash_hour()
    ).cast("bigint")


def time_dimension(staging: DataFrame, first: str | None = None) -> DataFrame:
    """One row per crash hour: key, hour, day, month, year and the hour as timestamp_ntz.

    The timestamp is built from its parts, so no session time zone shifts it.
    """
    d = F.col("crash_date")
    hours = _distinct(staging.select(
        timestamp_key().alias("timestamp_id"),
        crash_hour().alias("hour"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        *([first] if first else []),
    ), first)
    return hours.withColumn(
        "date_obj",
        F.make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0)),
    )


def rounded_coordinate(c: str) -> Column:
    """Half-up rounding to six decimals of the shortest decimal text of the double.

    Non-finite values and values of 1000 or more in size give null.
    """
    x = F.col(c)
    finite = ~F.isnan(x) & (F.abs(x) < 1000)
    return F.when(finite, x.try_cast("decimal(9,6)"))


def coordinate_key(lat: Column, lon: Column) -> Column:
    """``(a + 10^9) * 2*10^9 + (b + 10^9)`` with a, b the coordinates in millionths."""
    a = (lat * 1000000).cast("bigint")
    b = (lon * 1000000).cast("bigint")
    return (a + F.lit(10**9)) * F.lit(2 * 10**9) + (b + F.lit(10**9))


def with_rounded_position(staging: DataFrame) -> DataFrame:
    lat = rounded_coordinate("latitude")
    lon = rounded_coordinate("longitude")
    return staging.withColumn("_lat", lat).withColumn("_lon", lon).withColumn(
        "coordinate_id",
        F.when(F.col("_lat").isNotNull() & F.col("_lon").isNotNull(), coordinate_key(F.col("_lat"), F.col("_lon"))),
    )


def coordinate_dimension(staging: DataFrame, first: str | None = None) -> DataFrame:
    """Distinct crash positions rounded to six decimals, keyed by their packed value."""
    placed = with_rounded_position(staging).where(F.col("coordinate_id").isNotNull())
    return _distinct(placed.select(
        F.col("coordinate_id").alias("coordinates_id"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        *([first] if first else []),
    ), first)


ADDRESS_FIELDS = ["borough", "zip_code", *spec.STREETS]


def address_columns() -> dict[str, Column]:
    """Address fields as stored: text as is, the zip code as decimal text."""
    return {
        "borough": F.col("borough"),
        "zip_code": F.col("zip_code").cast("string"),
        **{s: F.col(s) for s in spec.STREETS},
    }


def address_key(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each prefixed by its length, so the encoding is unambiguous."""
    parts = []
    for name in ADDRESS_FIELDS:
        v = F.coalesce(fields[name], F.lit(""))
        parts += [F.length(v).cast("string"), F.lit(":"), v]
    return F.sha2(F.concat(*parts), 256)


def address_dimension(staging: DataFrame, first: str | None = None) -> DataFrame:
    """Distinct (borough, zip code text, on, cross, off street), keyed by content hash."""
    fields = address_columns()
    extra = [first] if first else []
    addresses = _distinct(staging.select(*[fields[n].alias(n) for n in ADDRESS_FIELDS], *extra), first)
    return addresses.select(address_key({n: F.col(n) for n in ADDRESS_FIELDS}).alias("address_id"), *ADDRESS_FIELDS, *extra)
