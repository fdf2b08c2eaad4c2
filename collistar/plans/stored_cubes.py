"""The four cubes as stored counts that follow the star.

A load adds its new facts to the cells and takes the replaced ones off; facts that
stay are not read. Cells are stored by year, so only years with a change are
written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collistar.operators.corrections import GROUP
from collistar.operators.olap import COUNT, cube_counts
from collistar.sources.store import Draft, Snapshot
from collistar.sources.tables import materialize

CUBES = {
    "cube_time_borough": ["year", "month", "borough"],
    "cube_vehicle_factor": ["vehicle_type", "contributing_factor"],
    "cube_factor_borough": ["contributing_factor", "borough"],
    "cube_time_vehicle": ["year", "month", "day", "hour", "vehicle_type"],
}

_TYPES = {"year": "int", "month": "int", "day": "int", "hour": "int", "borough": "string", "vehicle_type": "string", "contributing_factor": "string"}
CELL = ["cube", *_TYPES]


def create(draft: Draft) -> None:
    columns = ", ".join(f"{c} {t}" for c, t in _TYPES.items())
    draft.create("cubes", T.StructType.fromDDL(f"cube string, {columns}, {COUNT} bigint"), key="year", width=1)


def _described(draft: Draft, facts: DataFrame, amount: int) -> DataFrame:
    """Facts with everything that a cube groups by; ``amount`` is what each adds to a count."""
    labels = draft.read("dim_labels")
    hours = F.broadcast(draft.read("dim_timestamps"))  # one row per hour of the calendar at most
    out = facts.join(hours, "timestamp_id").join(draft.read("dim_addresses").select("address_id", "borough"), "address_id")
    for group, key, name in (("vehicle", "vehicle1_id", "vehicle_type"), ("factor", "contributing_factor1_id", "contributing_factor")):
        named = labels.where(F.col(GROUP) == group).select(F.col("label_id").alias(key), F.col("label").alias(name))
        out = out.join(named, key, "left")
    return out.select(*_TYPES, F.lit(amount).alias("amount"))


def count_changes(draft: Draft, new: DataFrame, replaced: DataFrame) -> None:
    """Adds ``new`` facts to the stored cells and takes ``replaced`` ones off; cells that fall to 0 disappear.

    Only a cube's grand total stays at 0.
    """
    rows = _described(draft, new, 1).unionByName(_described(draft, replaced, -1))
    rows = materialize(rows.groupBy(*_TYPES).agg(F.sum("amount").alias("amount")), "cells")  # all cubes read these few rows
    cells = []
    for name, dims in CUBES.items():
        known = reduce(lambda a, b: a & b, [F.col(d).isNotNull() for d in dims])
        counts = cube_counts(rows.where(known), dims, (), amount=F.col("amount"))
        columns = [F.col(c) if c in dims else F.lit(None).cast(t).alias(c) for c, t in _TYPES.items()]
        cells.append(counts.select(F.lit(name).alias("cube"), *columns, COUNT))
    change = reduce(DataFrame.unionByName, cells)
    years = [r[0] for r in change.select(draft.range_of("cubes")).distinct().collect()]
    total = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in _TYPES])
    after = draft.read("cubes", years).unionByName(change).groupBy(*CELL).agg(F.sum(COUNT).alias(COUNT))
    draft.rewrite("cubes", years, after.where((F.col(COUNT) != 0) | total))


def changed_cells(before: Snapshot, after: Snapshot) -> DataFrame:
    """Cells whose count differs between two snapshots, 0 where a cell doesn't exist; only parts that differ are read."""
    names = {*before.ranges("cubes"), *after.ranges("cubes")}
    parts = [r for r in names if before.ranges("cubes").get(r) != after.ranges("cubes").get(r)]
    none = F.lit(0).cast("bigint")
    old = before.read("cubes", parts).select(*CELL, F.col(COUNT).alias("accidents_before"), none.alias("accidents_after"))
    new = after.read("cubes", parts).select(*CELL, none.alias("accidents_before"), F.col(COUNT).alias("accidents_after"))
    cells = old.unionByName(new).groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in ("accidents_before", "accidents_after")])
    return cells.where("accidents_before <> accidents_after")
