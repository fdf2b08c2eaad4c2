"""Consecutive keys do not depend on partitioning."""

from pyspark.sql import functions as F

from collistar.operators.keys import ROWS_PER_TASK, consecutive_keys, in_ranges


def test_keys_follow_order_for_any_partitioning(spark):
    ids = [(i * 7919) % 10007 for i in range(3000)]
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(parts)
        got = dict(consecutive_keys(df, ["k"], "key", start=41).select("k", "key").collect())
        assert got == {k: 42 + n for n, k in enumerate(sorted(ids))}


def test_keys_restart_within_groups_with_column_start(spark):
    rows = [(g, k, {"a": 0, "b": 100}[g]) for g in "ab" for k in range(50, 0, -1)]
    df = spark.createDataFrame(rows, "g string, k long, s long").repartition(5)
    got = consecutive_keys(df, [F.col("k")], "key", start="s", within=["g"]).collect()
    for r in got:
        assert r["key"] == r["s"] + r["k"]


def test_many_rows_are_sorted_in_more_tasks(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = in_ranges(spark.range(10_000), [F.col("id")], rows=3 * usual * ROWS_PER_TASK).select(F.spark_partition_id()).distinct().count()
    assert tasks == 3 * usual
