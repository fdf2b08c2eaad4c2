"""Help for the people who review label corrections: history, impact and suggestions.

``versions`` holds every saved version of the correction files, one row per line:
``entry_id``, ``slot_group``, ``version``, ``original`` and ``corrected``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collistar import spec
from collistar.operators.corrections import GROUP, apply_corrections, slot_value_counts
from collistar.operators.keys import consecutive_keys
from collistar.sources.tables import materialize


def corrections_history(versions: DataFrame) -> DataFrame:
    """The lines added, removed or changed by each version since the one before.

    A repeated original is told apart by its occurrence (1, 2, ... in line
    order). Blank corrections are null. A version without a difference gives one
    row with the change 'none'.
    """
    steps = versions.select(GROUP, "version").distinct().withColumn(
        "_next", F.lead("version").over(Window.partitionBy(GROUP).orderBy("version"))
    )
    same_original = Window.partitionBy(GROUP, "version", "original").orderBy("entry_id")
    lines = versions.select(
        GROUP,
        "version",
        "original",
        F.row_number().over(same_original).alias("occurrence"),
        F.when(F.col("corrected") != "", F.col("corrected")).alias("corrected"),
    ).join(steps, [GROUP, "version"])
    # Each line counts as new in its own version and as old in the next one.
    after = lines.select(GROUP, "version", "original", "occurrence", "corrected", F.lit(True).alias("_new"))
    before = lines.where(F.col("_next").isNotNull()).select(
        GROUP, F.col("_next").alias("version"), "original", "occurrence", "corrected", F.lit(False).alias("_new")
    )
    compared = after.unionByName(before).groupBy(GROUP, "version", "original", "occurrence").agg(
        F.bool_or("_new").alias("_in_new"),
        F.bool_and("_new").alias("_only_new"),
        F.max(F.when(~F.col("_new"), F.col("corrected"))).alias("old_corrected"),
        F.max(F.when(F.col("_new"), F.col("corrected"))).alias("new_corrected"),
    )
    change = (
        F.when(F.col("_only_new"), "added")
        .when(~F.col("_in_new"), "removed")
        .when(~F.col("old_corrected").eqNullSafe(F.col("new_corrected")), "changed")
    )
    columns = [GROUP, "version", "original", "occurrence", "change", "old_corrected", "new_corrected"]
    changes = compared.withColumn("change", change).where(F.col("change").isNotNull()).select(columns)
    nothing = F.lit(None).cast("string")
    unchanged = steps.join(changes.select(GROUP, "version").distinct(), [GROUP, "version"], "left_anti").select(
        GROUP, "version", nothing.alias("original"), F.lit(0).alias("occurrence"), F.lit("none").alias("change"),
        nothing.alias("old_corrected"), nothing.alias("new_corrected"),
    )
    return changes.unionByName(unchanged)


def newest_corrections(versions: DataFrame) -> DataFrame:
    """Each group's highest version as a correction table in long form."""
    newest = versions.groupBy(GROUP).agg(F.max("version").alias("version"))
    return versions.join(newest, [GROUP, "version"]).select(
        GROUP, F.col("entry_id").alias("line_no"), "original", "corrected"
    )


def correction_impact(staging: DataFrame, corrections: DataFrame, versions: DataFrame) -> DataFrame:
    """How many slots and accidents get another label under the newest reviewed corrections.

    A group without saved versions changes nothing.
    """
    new = apply_corrections(newest_corrections(versions)).withColumnRenamed("label", "_new")
    old = apply_corrections(corrections).join(versions.select(GROUP).distinct(), GROUP, "left_semi")
    relabelled = (
        old.withColumnRenamed("label", "_old")
        .join(new, [GROUP, "original"], "full")
        .select(
            GROUP,
            F.col("original").alias("value"),
            F.coalesce("_old", "original").alias("old_label"),
            F.coalesce("_new", "original").alias("new_label"),
        )
        .where((F.col("old_label") != F.col("new_label")) & (F.col("value") != ""))
    )
    slots = F.array(*[
        F.struct(F.lit(g).alias(GROUP), F.col(c).alias("value")) for g, cols in spec.GROUPS.items() for c in cols
    ])
    used = staging.select("collision_id", F.explode(F.filter(slots, lambda s: s["value"] != "")).alias("s"))
    per_accident = (
        used.select("collision_id", "s.*")
        .join(relabelled, [GROUP, "value"])
        .groupBy(GROUP, "old_label", "new_label", "collision_id")
        .agg(F.count(F.lit(1)).alias("slots"))
    )
    return per_accident.groupBy(GROUP, "old_label", "new_label").agg(
        F.sum("slots").alias("slots"), F.count(F.lit(1)).alias("accidents")
    )


# Up to this length, labels that differ in two characters are found by leaving characters out.
SHORT_LABEL = 32


def _shortened(text: Column, n: Column, deletions: int) -> Column:
    """Hashes of ``text`` with up to ``deletions`` of its ``n`` characters left out."""
    made = F.array(text)
    for _ in range(deletions):
        without = F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(made, lambda t: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, n))))
        made = F.array_union(made, F.flatten(without))
    return F.array_distinct(F.transform(made, lambda t: F.xxhash64(t)))


def _share_shortened(labels: DataFrame, others: DataFrame, bound: int) -> DataFrame:
    """Labels at a distance of ``bound`` at most are equal once each has lost ``bound`` characters at most."""
    labels = labels.withColumn("_part", F.explode(_shortened(F.col("low"), F.col("n"), bound)))
    others = others.withColumn("_part", F.explode(_shortened(F.col("_low"), F.col("_n"), bound)))
    return labels.join(others.hint("merge"), [GROUP, "_part"])


def _share_piece(labels: DataFrame, others: DataFrame, bound: int) -> DataFrame:
    """With k differences allowed, one of k + 1 pieces of a label stands unchanged in the other one.

    Piece i (from 0) has moved by at most i characters from the left and k - i from the right.
    """
    first, width = "i * m div (k + 1)", "(i + 1) * m div (k + 1) - i * m div (k + 1)"
    others = (
        others.withColumn("m", F.col("_n"))
        .withColumn("k", F.explode(F.expr(f"sequence(least({bound}, m div 4), least({bound}, m * 4 div 3 div 4))")))
        .withColumn("i", F.explode(F.expr("sequence(0, k)")))
        .withColumn("_part", F.expr(f"substr(_low, {first} + 1, {width})"))
    )
    labels = (
        labels.withColumn("m", F.explode(F.expr("sequence((n * 3 + 3) div 4, n * 4 div 3)")))
        .withColumn("k", F.expr(f"least({bound}, greatest(n, m) div 4)"))
        .withColumn("i", F.explode(F.expr("sequence(0, k)")))
        .withColumn("moved", F.explode(F.expr("filter(sequence(-i, i), x -> abs(x - (n - m)) <= k - i)")))
        .where(f"{first} + moved >= 0 AND {first} + moved + {width} <= n")
        .withColumn("_part", F.expr(f"substr(low, {first} + moved + 1, {width})"))
    )
    return labels.join(others.hint("merge"), [GROUP, "m", "k", "i", "_part"])


def suggest_corrections(staging: DataFrame, corrections: DataFrame) -> DataFrame:
    """For each label a more common one of its group that is nearly spelt alike.

    Up to a quarter of the longer label's characters may differ, letter case
    aside. The nearest label counts, so the search begins with those that differ in
    letter case only, goes on to one and two characters, and then doubles the
    distance; a label that has found another one takes no part in later steps. So
    where many labels are alike, nearly all are done before far ones are compared.
    """
    labels = (
        slot_value_counts(staging)
        .join(apply_corrections(corrections).withColumnRenamed("original", "value"), [GROUP, "value"], "left")
        .groupBy(GROUP, F.coalesce("label", "value").alias("label"))
        .agg(F.sum("uses").alias("uses"))
    )
    labels = consecutive_keys(labels, [F.desc("uses"), F.col("label")], "rank", within=[GROUP])
    labels = materialize(labels.withColumn("low", F.lower("label")).withColumn("n", F.length("low")), "labels")
    # Of labels that differ in letter case only, the most common one stands for all.
    others = labels.groupBy(GROUP, F.col("low").alias("_low"), F.col("n").alias("_n")).agg(F.min("rank").alias("_rank"), F.max("uses").alias("_uses"))
    others = materialize(others, "spellings")
    # A label has many parts: few rows are dealt out to all tasks before, and their parts are never broadcast.
    tasks = int(staging.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = others.repartition(tasks, "_low")

    def nearest(met: DataFrame, bound: int) -> DataFrame:
        distance = F.levenshtein("low", "_low", bound)
        near = met.where(F.col("_uses") > F.col("uses")).withColumn("distance", distance)
        near = near.where((F.col("distance") >= 0) & (F.col("distance") * 4 <= F.greatest("n", "_n")))
        return near.groupBy(GROUP, "rank").agg(F.min(F.shiftleft(F.col("distance").cast("bigint"), 40) + F.col("_rank")).alias("best"))

    found = materialize(nearest(labels.join(others, (labels[GROUP] == others[GROUP]) & (F.col("low") == F.col("_low"))).drop(others[GROUP]), 0), "nearest")
    bound = 1
    while True:
        left = labels.join(found, [GROUP, "rank"], "left_anti").repartition(tasks, "rank")
        longest = left.agg(F.max("n")).first()[0] or 0
        if longest * 4 // 3 // 4 <= bound // 2:  # no label may differ by more than what was searched
            break
        if bound <= 2:
            short = left.where(F.col("n") <= SHORT_LABEL)
            near = nearest(_share_shortened(short, dealt.where(F.col("_n") <= SHORT_LABEL + bound), bound), bound)
            near = near.unionByName(nearest(_share_piece(left.where(F.col("n") > SHORT_LABEL), dealt, bound), bound))
        else:
            near = nearest(_share_piece(left, dealt, bound), bound)
        found = materialize(found.unionByName(near), "nearest")
        bound *= 2
    suggested = labels.select(GROUP, F.col("rank").alias("_rank"), F.col("label").alias("suggestion"))
    best = found.select(GROUP, "rank", F.shiftright("best", 40).cast("int").alias("distance"), F.expr(f"best & {2**40 - 1}L").alias("_rank"))
    return labels.join(best, [GROUP, "rank"]).join(suggested, [GROUP, "_rank"]).select(GROUP, "label", "uses", "suggestion", "distance")
