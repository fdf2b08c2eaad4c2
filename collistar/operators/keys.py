"""Consecutive surrogate keys without a global window.

Rows are range-partitioned on the order key and sorted within each partition;
each row's position inside its partition and the partition index are then
written once below the checkpoint folder (so both are fixed even if a task is
retried or partitions are later coalesced). The per-partition row counts form a
table with one row per partition and group — bounded by the partition count, not
by the data — whose prefix sums are broadcast back as offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collistar.session import checkpoint_root
from collistar.sources.tables import materialize


# Most rows that a task sorts at once, as far as their number is known beforehand.
ROWS_PER_TASK = 250_000


def in_ranges(df: DataFrame, order: Sequence[Column], rows: int = 0) -> DataFrame:
    """``df`` dealt out by ranges of ``order``, to more tasks than usual if it has very many ``rows``."""
    tasks = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *order) if tasks > usual else df.repartitionByRange(*order)


def consecutive_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str,
    start: int | str = 0,
    within: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] | None = None,
    rows: int = 0,
) -> DataFrame:
    """Add ``key`` numbering rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``within`` restarts the numbering per group. ``start`` is a number or the
    name of a column that is constant within each group (for example the current
    maximum key of that group). The keys do not depend on how the input is
    partitioned; ties in ``order_by`` are numbered in an arbitrary order.
    ``store`` writes the ordered rows with all their columns and reads them back, for
    callers that keep them as a table anyway; otherwise they go to a folder of their own.
    ``rows`` is their number, if it is known: many wide rows are then sorted in more tasks,
    each within its memory.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    within = list(within)
    order = [F.col(c) if isinstance(c, str) else c for c in [*within, *order_by]]
    pid = F.spark_partition_id().cast("bigint")
    ranged = (
        in_ranges(df, order, rows)
        .sortWithinPartitions(*order)
        .withColumn("__ck_pid", pid)
        .withColumn("__ck_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
    )
    ranged = store(ranged) if store is not None else materialize(ranged, "keys")
    counts = ranged.groupBy("__ck_pid", *within).agg(
        F.count(F.lit(1)).alias("__ck_n"), F.min("__ck_pos").alias("__ck_first")
    )
    before = Window.partitionBy(*within).orderBy("__ck_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__ck_offset", F.coalesce(F.sum("__ck_n").over(before), F.lit(0)))
    base = F.col(start) if isinstance(start, str) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), ["__ck_pid", *within])
        .withColumn(key, (base + F.col("__ck_offset") + F.col("__ck_pos") - F.col("__ck_first") + 1).cast("bigint"))
        .drop("__ck_pid", "__ck_pos", "__ck_n", "__ck_first", "__ck_offset")
    )
