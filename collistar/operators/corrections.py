"""Label vocabularies and correction tables.

A correction table lists raw spellings (``original``) with an optional canonical
label (``corrected``); a blank correction keeps the original. Matching is exact
and case-sensitive, and a correction applies once, never chained. Tables are
handled in long form ``(slot_group, line_no, original, corrected)`` so that the
factor and vehicle groups share one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collistar import spec
from collistar.operators.keys import consecutive_keys

GROUP = "slot_group"


def long_form(**tables: DataFrame) -> DataFrame:
    """Stack correction tables given as ``group=DataFrame`` into long form."""
    parts = [
        t.select(F.lit(g).alias(GROUP), F.col("line_no").cast("bigint"), "original", "corrected")
        for g, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def slot_values(staging: DataFrame) -> DataFrame:
    """Every slot value of staging as ``(slot_group, value)``, one scan for both groups."""
    entries = [
        F.struct(F.lit(g).alias(GROUP), F.col(c).alias("value"))
        for g, cols in spec.GROUPS.items()
        for c in cols
    ]
    return staging.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def slot_value_counts(staging: DataFrame) -> DataFrame:
    """Uses of each distinct non-blank slot value per group (partially aggregated)."""
    return (
        slot_values(staging)
        .where(F.col("value") != F.lit(""))
        .groupBy(GROUP, "value")
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def slot_vocabulary(staging: DataFrame) -> DataFrame:
    """Distinct non-blank slot values per group, ordered by value (code points)."""
    return slot_value_counts(staging).select(GROUP, "value").orderBy(GROUP, "value")


def first_uses(staging: DataFrame, by: str) -> DataFrame:
    """Every distinct non-blank slot value (``original``) with the smallest ``by`` of the rows that use it."""
    slots = [F.struct(F.lit(g).alias(GROUP), F.col(c).alias("original")) for g, cols in spec.GROUPS.items() for c in cols]
    filled = F.filter(F.array(*slots), lambda s: s["original"] != F.lit(""))
    return staging.select(by, F.explode(filled).alias("s")).select(by, "s.*").groupBy(GROUP, "original").agg(F.min(by).alias(by))


def slot_union_distinct(staging: DataFrame) -> DataFrame:
    """Distinct slot values per group keeping '' and null, ascending, nulls last."""
    return (
        slot_values(staging)
        .distinct()
        .orderBy(F.col(GROUP).asc(), F.col("value").asc_nulls_last())
    )


def spelling_key() -> Column:
    """Review order of a line: lower-cased original, original, then line number.

    A null original sorts like a blank one; lines without a number come last.
    """
    original = F.coalesce("original", F.lit(""))
    return F.struct(
        F.lower(original).alias("k1"),
        original.alias("k2"),
        F.col("line_no").isNull().alias("k3"),
        F.col("line_no").alias("k4"),
    )


def label_of(corrected: Column, original: Column) -> Column:
    """The canonical label: ``corrected`` if filled in, else ``original``."""
    return F.when(corrected.isNull() | (corrected == F.lit("")), original).otherwise(corrected)


def first_lines(corrections: DataFrame) -> DataFrame:
    """The deciding line of each original: the one with the smallest line_no."""
    first = corrections.groupBy(GROUP, "original").agg(
        F.min(F.struct("line_no", "corrected")).alias("first")
    )
    return first.select(GROUP, "original", F.col("first.line_no").alias("line_no"), F.col("first.corrected").alias("corrected"))


def apply_corrections(corrections: DataFrame) -> DataFrame:
    """Per group and original, its label (first line decides; never chained)."""
    return first_lines(corrections).select(
        GROUP, "original", label_of(F.col("corrected"), F.col("original")).alias("label")
    )


def corrections_merge(corrections: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Existing lines unchanged plus one blank line per unlisted vocabulary value.

    New lines are numbered after the group's current maximum line_no, in order of
    lower-cased value, then value.
    """
    new = vocabulary.select(GROUP, F.col("value").alias("original")).join(
        corrections.select(GROUP, "original"), [GROUP, "original"], "left_anti"
    )
    current_max = corrections.groupBy(GROUP).agg(F.max("line_no").alias("_max"))
    new = new.join(F.broadcast(current_max), GROUP, "left").withColumn(
        "_max", F.coalesce("_max", F.lit(0)).cast("bigint")
    )
    numbered = consecutive_keys(
        new, [F.lower("original"), F.col("original")], "line_no", start="_max", within=[GROUP]
    )
    return corrections.select(GROUP, "line_no", "original", "corrected").unionByName(
        numbered.select(GROUP, "line_no", "original", F.lit(None).cast("string").alias("corrected"))
    )


def pending_corrections(corrections: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Vocabulary values that the group's correction table does not list."""
    return vocabulary.select(GROUP, F.col("value").alias("original")).join(
        corrections.select(GROUP, "original"), [GROUP, "original"], "left_anti"
    )


def refresh_corrections(corrections: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Merge unseen values, then renumber every line from 1 in review order.

    Review order: lower-cased original, original (code points), old line_no.
    """
    merged = corrections.select(GROUP, "line_no", "original", "corrected").unionByName(
        pending_corrections(corrections, vocabulary).select(
            GROUP,
            F.lit(None).cast("bigint").alias("line_no"),
            "original",
            F.lit(None).cast("string").alias("corrected"),
        )
    )
    renumbered = consecutive_keys(
        merged.withColumnRenamed("line_no", "_old"),
        [F.lower("original").asc_nulls_last(), F.col("original").asc_nulls_last(), F.col("_old").asc_nulls_last()],
        "line_no",
        within=[GROUP],
    )
    return renumbered.select(GROUP, "line_no", "original", "corrected")


def apply_corrections_default(corrections: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Legacy mapping: a blank correction gives the group's fixed default label.

    ``found`` tells whether the value is listed; its label is null when not.
    """
    first = first_lines(corrections)
    default = F.create_map(*[x for g, d in spec.LEGACY_DEFAULT_LABEL.items() for x in (F.lit(g), F.lit(d))])
    joined = vocabulary.select(GROUP, F.col("value").alias("original")).join(
        first.withColumn("found", F.lit(True)), [GROUP, "original"], "left"
    )
    return joined.select(
        GROUP,
        "original",
        F.coalesce("found", F.lit(False)).alias("found"),
        F.when(
            F.col("found"),
            label_of(F.col("corrected"), default[F.col(GROUP)]),
        ).alias("label"),
    )


def case_variant_labels(staging: DataFrame) -> DataFrame:
    """Values that differ from another value of their group only by letter case."""
    counts = slot_value_counts(staging).withColumn("folded", F.lower("value"))
    same_fold = Window.partitionBy(GROUP, "folded")
    return (
        counts.withColumn("_variants", F.count(F.lit(1)).over(same_fold))
        .where(F.col("_variants") > 1)
        .select(GROUP, "value", "folded", F.col("uses").cast("bigint"))
    )


def correction_chain_report(corrections: DataFrame) -> DataFrame:
    """Deciding lines whose correction is itself an original corrected to something else."""
    first = first_lines(corrections).where(F.col("corrected").isNotNull() & (F.col("corrected") != ""))
    nxt = first.where(F.col("corrected") != F.col("original")).select(
        F.col(GROUP).alias("_group"), F.col("original").alias("_target"), F.col("corrected").alias("next_corrected")
    )
    linked = first.join(
        nxt, (F.col(GROUP) == F.col("_group")) & (F.col("corrected") == F.col("_target")), "inner"
    )
    return linked.select(GROUP, "line_no", "original", "corrected", "next_corrected")


def line_labels(corrections: DataFrame) -> DataFrame:
    """Every line's label (lines of a repeated original all count)."""
    return corrections.select(
        GROUP, "line_no", "original", label_of(F.col("corrected"), F.col("original")).alias("label")
    )


def label_dimension(corrections: DataFrame) -> DataFrame:
    """Distinct labels per group, numbered from 1 by the smallest line_no giving each."""
    firsts = line_labels(corrections).groupBy(GROUP, "label").agg(F.min("line_no").alias("_first"))
    return consecutive_keys(firsts, ["_first"], "label_id", within=[GROUP]).select(GROUP, "label", "label_id")


def labels_by_spelling(corrections: DataFrame) -> DataFrame:
    """Distinct labels per group with the first line in review order that gives each; blank lines give none."""
    filled = (F.col("original") != "") | (F.col("corrected") != "")
    lines = line_labels(corrections.where(F.coalesce(filled, F.lit(False))))
    return lines.groupBy(GROUP, "label").agg(F.min(spelling_key()).alias("_first"))


def label_dimension_by_spelling(corrections: DataFrame) -> DataFrame:
    """Distinct labels per group, numbered from 1 by their smallest (lower(original), original)."""
    firsts = labels_by_spelling(corrections)
    return consecutive_keys(firsts, ["_first"], "label_id", within=[GROUP]).select(GROUP, "label", "label_id")


def label_key_map(corrections: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Every original with the key of its label (many spellings to one key)."""
    dimension = dimension if dimension is not None else label_dimension(corrections)
    return apply_corrections(corrections).join(dimension, [GROUP, "label"], "inner").select(
        GROUP, "original", "label_id"
    )


def dimension_upsert(
    dimension: DataFrame, corrections: DataFrame, order: str = "line"
) -> DataFrame:
    """Get-or-create label keys over ``(slot_group, label_id, label)``.

    Existing rows are kept unchanged, followed by those of :func:`new_label_keys`.
    """
    return dimension.select(GROUP, "label_id", "label").unionByName(new_label_keys(dimension, corrections, order))


def new_label_keys(dimension: DataFrame, corrections: DataFrame, order: str = "line", first: int = 0) -> DataFrame:
    """Labels of ``corrections`` that are not exactly in ``dimension``, with keys of their own.

    Keys follow the group's maximum, or start from ``first`` when the group is
    empty, ordered by the smallest line_no giving a label (``order='line'``) or by
    the smallest (lower(original), original) (``order='spelling'``).
    """
    if order == "line":
        firsts = line_labels(corrections).groupBy(GROUP, "label").agg(F.min("line_no").alias("_first"))
    else:
        firsts = labels_by_spelling(corrections)
    new = firsts.join(dimension.select(GROUP, "label"), [GROUP, "label"], "left_anti")
    current = dimension.groupBy(GROUP).agg(F.max("label_id").alias("_max"))
    new = new.join(F.broadcast(current), GROUP, "left").withColumn(
        "_start", F.coalesce(F.col("_max"), F.lit(first - 1)).cast("bigint")
    )
    numbered = consecutive_keys(new, ["_first"], "label_id", start="_start", within=[GROUP])
    return numbered.select(GROUP, "label_id", "label")


def stable_label_keys(dimension: DataFrame) -> DataFrame:
    """One key per label of a dimension: the smallest when a label is listed twice."""
    return dimension.groupBy(GROUP, "label").agg(F.min("label_id").alias("label_id"))
