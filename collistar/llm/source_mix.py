"""How often to repeat each document so that sources appear in given proportions.

A document's share of copies is the same as that of its whole source, so it is
usually no whole number. Pivotal rounding makes it one: of two documents with a
fraction left, one passes words on to the other, in a random direction, until one
of them has a whole number of copies. The words of the pair stay the same, so a
source misses its target by a small document at most, unless single documents hold
much of it.

This runs as a tree. Documents are dealt into blocks of bounded size, each block
leaves one document at most with a fraction, and those meet in the next level's
blocks. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collistar.operators.keys import consecutive_keys
from collistar.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Documents that one block settles on average. Small ones even out what large ones leave, so a block holds many.
BLOCK = 2000

# From where a block holds fewer than so many times a document's words, the document takes the shorter way to a whole number.
LAST_WORDS = 8

_TINY = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[int], most: float) -> DataFrame:
    """Per ``source`` its ``source_size`` and ``target`` in words.

    Sources take ``weights`` in turn, in code point order with null last. A target
    stops at ``most`` times the source's size; what it can't take goes to the others
    by weight, again and again until no target is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = consecutive_keys(sources, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    sources = materialize(sources.select("source", "source_size", weight.cast("double").alias("_weight"), (F.col("source_size") * F.lit(float(most))).alias("_limit")), "sources")
    level, full = 0.0, -1  # words per unit of weight, sources at their limit
    while True:
        at_limit = F.col("_weight") * level > F.col("_limit")
        found = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.when(at_limit, F.col("_limit"))), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("_weight"))), F.lit(0.0)).alias("open"),
            F.count_if(at_limit).alias("full"),
        ).first()
        if found.full == full or not found.open:
            break
        full, level = found.full, (found.words - found.taken) / found.open
    return sources.select("source", "source_size", F.least("_limit", F.col("_weight") * level).alias("target"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.get(F.transform(F.array(value), body), 0)


def _is_whole(unit: Column) -> Column:
    return unit["share"].isin(0.0, 1.0)


def _pass_words(old: Column, new: Column, rest: Column) -> Column:
    """Both documents after one has passed words to the other until either has a whole number of copies."""
    give = F.least(old["share"] * old["size"], (1 - new["share"]) * new["size"])
    take = F.least((1 - old["share"]) * old["size"], new["share"] * new["size"])
    draw = F.pmod(F.xxhash64(old["doc_id"], old["repeat"], new["doc_id"], new["repeat"]), F.lit(1 << 31)) / float(1 << 31)
    gives = F.when(rest < LAST_WORDS * old["size"], old["share"] < 0.5).otherwise(draw * (give + take) < take)

    def moved(unit: Column, words: Column) -> Column:
        share = unit["share"] + words / unit["size"]
        share = F.when(share < _TINY, 0.0).when(share > 1 - _TINY, 1.0).otherwise(share)
        return F.struct(unit["size"].alias("size"), unit["doc_id"].alias("doc_id"), unit["repeat"].alias("repeat"), share.alias("share"))

    return _let(F.when(gives, give).otherwise(-take), lambda words: F.array(moved(old, -words), moved(new, words)))


def _settle(units: DataFrame, keys: list[str]) -> DataFrame:
    """Per block the documents with a whole number of copies (``done``), and the one that still has a fraction (``open``)."""
    unit = F.struct("size", "doc_id", "repeat", "share")
    blocks = units.groupBy(*keys).agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"), F.sum("size").alias("words"))
    item = dict(blocks.dtypes)["units"]

    def step(state: Column, new: Column) -> Column:
        def after(pair: Column) -> Column:
            return F.struct(
                F.get(F.filter(pair, lambda u: ~_is_whole(u)), 0).alias("open"),
                F.concat(state["done"], F.filter(pair, _is_whole)).alias("done"),
                (state["rest"] - new["size"]).alias("rest"),
            )

        alone = F.struct(new.alias("open"), state["done"].alias("done"), (state["rest"] - new["size"]).alias("rest"))
        return F.when(state["open"].isNull(), alone).otherwise(_let(_pass_words(state["open"], new, state["rest"]), after))

    start = F.struct(F.lit(None).cast(item[len("array<") : -1]).alias("open"), F.array().cast(item).alias("done"), F.col("words").alias("rest"))
    return blocks.select(*keys, F.aggregate("units", start, step).alias("state")).select(*keys, "state.open", "state.done")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: float = 3, block_size: int = BLOCK) -> DataFrame:
    """Copies of every row of ``docs`` (doc_id, source, text) that bring each source near its target.

    Returns doc_id, source, ``size`` (words of the text), ``source_size``, ``target``
    (words that the source should have; all targets add up to all sizes), ``copies``
    and ``taken`` (copies times size). A document has the whole number just below or
    just above its source's share, never more than ``most``. Runs over the same rows agree.

    A null text has no words. Documents without words are taken as often as their
    source at least, which adds nothing. Null is a source of its own, after all
    others. Repeated rows, null ids among them, are rounded on their own. Without
    rows the result is empty. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = materialize(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = source_targets(sizes, weights, most)
    # Equal rows are counted before they are dealt out, and told apart by number.
    equal = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("_n"))
    units = equal.select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("repeat"))
    per_source = sizes.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).alias("blocks"))
    known = materialize(targets.join(per_source, targets["source"].eqNullSafe(per_source["source"])).drop(per_source["source"]), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = known.withColumn("whole", F.floor(share + _TINY)).withColumn("share", F.greatest(share - F.col("whole"), F.lit(0.0)))
    units = materialize(units.join(known.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "units")

    source = ["source", "source_size", "target", "whole", "blocks"]
    fixed = (F.col("size") == 0) | (F.col("share") < _TINY)
    results = [units.where(fixed).select("doc_id", "size", *source, F.lit(0.0).alias("share"))]
    units = units.where(~fixed)
    most_blocks = known.agg(F.max("blocks")).first()[0] or 0
    level = 0
    while most_blocks:
        block = F.pmod(F.xxhash64("doc_id", "repeat", F.lit(level)), F.col("blocks")).alias("block")
        settled = materialize(_settle(units.select("*", block), [*source, "block"]), "mix_level")
        results.append(settled.select(F.explode("done").alias("u"), *source).select("u.doc_id", "u.size", *source, "u.share"))
        left = settled.where(F.col("open").isNotNull())
        last = left.where(F.col("blocks") == 1).select("open.doc_id", "open.size", *source, F.round("open.share").alias("share"))
        results.append(last)
        fewer = F.ceil(F.col("blocks") / F.lit(block_size))
        units = left.where(F.col("blocks") > 1).select("open.*", *[fewer.alias(c) if c == "blocks" else c for c in source])
        most_blocks = 0 if most_blocks == 1 else -(-most_blocks // block_size)
        level += 1
    mixed = results[0]
    for part in results[1:]:
        mixed = mixed.unionByName(part)
    copies = (F.col("whole") + F.col("share")).cast("bigint")
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
