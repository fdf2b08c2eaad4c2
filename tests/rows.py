"""Builders of small raw feed rows for tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from collistar import spec
from collistar.sources.raw import RAW_SCHEMA


def raw_row(**values):
    row = {c: None for c in spec.RAW_COLUMNS}
    row.update(
        fetch_batch=1,
        fetched_at=dt.datetime(2020, 1, 1, 3, 0, 0),
        crash_date="2019-12-31T00:00:00.000",
        crash_time="7:05",
        latitude="45.123456",
        longitude="-122.654321",
        contributing_factor_vehicle_1="Glare",
        vehicle_type_code1="Sedan",
        collision_id="100",
    )
    row.update(values)
    return tuple(row[c] for c in spec.RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
