"""Slot label lookup and the accident fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar import spec
from collistar.operators.cleaning import casualty_columns, filled_slots
from collistar.operators.corrections import GROUP
from collistar.operators.dimensions import (
    ADDRESS_FIELDS,
    address_columns,
    address_key,
    timestamp_key,
    with_rounded_position,
)
from collistar.operators.keys import consecutive_keys
from collistar.sources.tables import materialize

# Largest key map (originals of both groups) that is broadcast to every task.
# Correction tables are human-reviewed and small; beyond this bound the lookup
# runs as a shuffle join over exploded slots instead.
BROADCAST_KEY_MAP_ROWS = 2_000_000

FACTOR_KEYS = [f"contributing_factor{i}_id" for i in range(1, spec.SLOTS + 1)]
VEHICLE_KEYS = [f"vehicle{i}_id" for i in range(1, spec.SLOTS + 1)]
SLOT_KEYS = {"factor": FACTOR_KEYS, "vehicle": VEHICLE_KEYS}


def _slot_pairs() -> list[tuple[str, str, str]]:
    return [
        (g, slot, key)
        for g in ("factor", "vehicle")
        for slot, key in zip(spec.GROUPS[g], SLOT_KEYS[g])
    ]


def slot_lookup(
    staging: DataFrame,
    key_map: DataFrame,
    keep: Sequence[str] = ("collision_id",),
    broadcast_limit: int = BROADCAST_KEY_MAP_ROWS,
) -> DataFrame:
    """Add the label key of every factor and vehicle slot, keeping slot positions.

    ``key_map`` has one row per ``(slot_group, original)`` with its ``label_id``.
    A blank or unlisted value gives null. The map is broadcast when its row count
    is within ``broadcast_limit``; otherwise slots are exploded, joined with a
    shuffle and folded back by ``collision_id``, which is unique in staging.
    """
    key_map = key_map.where(F.col("original") != F.lit("")).select(GROUP, "original", "label_id")
    out = staging.select(*keep, *spec.FACTOR_SLOTS, *spec.VEHICLE_SLOTS)
    # Materialised once: the ten slot joins then share it instead of each
    # re-deriving the map from the correction tables and staging.
    key_map = materialize(key_map, "key_map")
    if key_map.count() <= broadcast_limit:
        # One build side per group, identical for its five slots, so the plan
        # broadcasts each group's map once and reuses it for every slot. Grouping
        # by the original (one row each already) tells the optimizer the side is
        # unique on the join key, so a lookup whose key is never used is dropped.
        maps = {
            g: key_map.where(F.col(GROUP) == g)
            .groupBy(F.col("original").alias("_o"))
            .agg(F.min("label_id").alias("_k"))
            for g in spec.GROUPS
        }
        for g, slot, key in _slot_pairs():
            m = F.broadcast(maps[g]).alias(key)
            out = (
                out.join(m, out[slot] == F.col(f"{key}._o"), "left")
                .withColumn(key, F.col(f"{key}._k"))
                .drop(F.col(f"{key}._o"))
                .drop(F.col(f"{key}._k"))
            )
        return out.select(*keep, *FACTOR_KEYS, *VEHICLE_KEYS)
    return _slot_lookup_shuffled(out, key_map, list(keep))


def _slot_lookup_shuffled(rows: DataFrame, key_map: DataFrame, keep: list[str]) -> DataFrame:
    entries = [
        F.struct(F.lit(g).alias(GROUP), F.lit(key).alias("_key"), F.col(slot).alias("original"))
        for g, slot, key in _slot_pairs()
    ]
    # Only filled slots are dealt out: blanks have no key and would all meet in one task.
    filled = F.filter(F.array(*entries), lambda e: e["original"] != F.lit(""))
    exploded = rows.select("collision_id", F.explode(filled).alias("e")).select("collision_id", "e.*")
    looked = exploded.join(key_map, [GROUP, "original"])
    keyed = looked.groupBy("collision_id").pivot("_key", FACTOR_KEYS + VEHICLE_KEYS).agg(F.first("label_id"))
    return rows.select(*keep).join(keyed, "collision_id", "left").select(*keep, *FACTOR_KEYS, *VEHICLE_KEYS)


MEASURES = ["n_vehicles", "n_victims", "n_injured", "n_killed"] + ["n_" + c[len("number_of_"):] for c in spec.COUNTS]
UNLABELLED = ["collision_id", "timestamp_id", "address_id", "coordinate_id", *MEASURES]


def _unlabelled(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, keys, measures and the raw slots of every staged row."""
    positioned = with_rounded_position(staging)
    fields = address_columns()
    casualties = casualty_columns()
    return positioned.select(
        *keep,
        "collision_id",
        timestamp_key().alias("timestamp_id"),
        address_key(fields).alias("address_id"),
        "coordinate_id",
        filled_slots(spec.VEHICLE_SLOTS).alias("n_vehicles"),
        casualties["n_victims"].alias("n_victims"),
        casualties["n_injured"].alias("n_injured"),
        casualties["n_killed"].alias("n_killed"),
        *[F.col(c).alias("n_" + c[len("number_of_"):]) for c in spec.COUNTS],
        *spec.FACTOR_SLOTS,
        *spec.VEHICLE_SLOTS,
    )


def fact_measures(staging: DataFrame) -> DataFrame:
    """Fact rows without accident_id and label keys, for reports that name no label."""
    return _unlabelled(staging).select(*UNLABELLED)


def fact_rows(staging: DataFrame, key_map: DataFrame, broadcast_limit: int = BROADCAST_KEY_MAP_ROWS, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and the fact without accident_id: keys, label keys and measures per staged row."""
    return slot_lookup(_unlabelled(staging, keep), key_map, keep=[*keep, *UNLABELLED], broadcast_limit=broadcast_limit)


def fact_build(staging: DataFrame, key_map: DataFrame, start: int = 0, keep: Sequence[str] = (), rows: int = 0) -> DataFrame:
    """The accident fact: one row per staged row, numbered in collision_id order after ``start``.

    ``keep`` names columns of staging that follow those of the fact, and ``rows`` is the
    number of staged rows if it is known, see :func:`consecutive_keys`.

    Staged rows are numbered first: they are narrower than facts with their hashed
    keys, and sorting them doesn't run the lookups twice.
    """
    numbered = consecutive_keys(staging.select(*keep, *spec.STAGING_COLUMNS), ["collision_id"], "accident_id", start=start, rows=rows)
    return fact_rows(numbered, key_map, keep=["accident_id", *keep]).select(*spec.FACT_COLUMNS, *keep)


__all__ = [
    "ADDRESS_FIELDS",
    "FACTOR_KEYS",
    "SLOT_KEYS",
    "VEHICLE_KEYS",
    "fact_build",
    "fact_measures",
    "fact_rows",
    "slot_lookup",
]
