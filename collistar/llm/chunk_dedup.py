"""Repeated passages: content-defined chunks settle the long ones, runs of words their ends and the short ones."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.llm.column_names import free_names
from collistar.llm.text_arrays import SpanHasher, bounded_slices, raw_text
from collistar.sources.tables import materialize

WORD = re.compile(r"[^\x00-\x20]+")
#: Words that the gear hash looks back on, as a power of two.
GEAR_STEPS = 3


class Tokens(NamedTuple):
    """Words between white space of several texts; text r has the words ``first[r]:first[r + 1]``.

    ``doc`` is a word's text.
    """

    first: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    data, offsets = raw_text(column)
    blank = np.append(data <= 32, True)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    shown = ~blank[:-1]
    start = np.flatnonzero(shown & (np.append(True, blank[:-2]) | edge[:-1])) if len(data) else np.zeros(0, np.int64)
    end = np.flatnonzero(shown & (blank[1:] | edge[1:])) + 1
    first = np.searchsorted(start, offsets)
    doc = np.searchsorted(first, np.arange(len(start)), "right") - 1
    return Tokens(first, doc, SpanHasher(data)(start, end))


def chunk_ends(words: Tokens, bits: int) -> np.ndarray:
    """Where chunks end: after words whose gear hash has ``bits`` zeros, and at the end of each text.

    A gear hash shifts by one bit for each word and adds the word's hash, so its
    lowest bits depend on the last few words only. An insertion therefore moves
    the ends near it and no others.
    """
    gear = words.hash
    for step in range(GEAR_STEPS):
        back = 1 << step
        earlier = np.concatenate([np.zeros(min(back, len(gear)), np.uint64), gear[:-back]])
        gear = gear + (earlier << np.uint64(back))
    span = 1 << GEAR_STEPS
    zeros = (gear >> np.uint64(span)) & np.uint64((1 << bits) - 1) == 0
    inside = np.arange(len(gear)) - words.first[words.doc] >= span - 1
    ends = np.union1d(np.flatnonzero(zeros & inside) + 1, words.first[1:])
    return ends[ends > 0]


def repeated_chunks(docs: DataFrame, id: str, text: str, least: int, bits: int) -> DataFrame:
    """Pairs of neighbouring chunks that stand earlier in the corpus as well, as ``doc``, ``source`` and ``piece``.

    Pairs overlap by a chunk, so that they also cover the words around the border.
    A text of one chunk counts as a pair. Pairs of fewer than ``least`` words and
    those that overlap with their own first place are left to the word runs.
    """
    kind = docs.schema[id].dataType.simpleString()

    def cut(batches):
        for batch in bounded_slices(batches, "text"):
            words = tokens(batch["text"])
            ends = chunk_ends(words, bits)
            begins = np.append(0, ends[:-1]).astype(np.int64)[: len(ends)]
            doc = words.doc[begins]
            last = np.append(doc[1:] != doc[:-1], True)[: len(ends)]
            alone = last & np.append(True, doc[1:] != doc[:-1])[: len(ends)]
            stop = np.where(last, ends, np.append(ends[1:], 0)[: len(ends)])
            use = (~last | alone) & (stop - begins >= least)
            begins, stop, doc = begins[use], stop[use], doc[use]
            places = [begins - words.first[doc], stop - words.first[doc]]
            digest = SpanHasher(words.hash)(begins, stop).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(doc)), *[pa.array(x.astype(np.int32)) for x in places], pa.array(digest)], ["doc", "at", "end", "digest"])

    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("doc"), F.col(text).alias("text"))
    pairs = texts.mapInArrow(cut, f"doc {kind}, at int, end int, digest long")
    first = pairs.groupBy("digest").agg(F.min(F.struct("doc", "at", "end")).alias("first"), F.count("*").alias("n"))
    first = materialize(first.where("n > 1").drop("n"), "first_chunks")
    again = pairs.join(first, "digest").where("doc > first.doc OR doc = first.doc AND at >= first.end")
    return again.select("doc", F.col("first.doc").alias("source"), F.struct("at", "end").alias("piece"))


class Runs(NamedTuple):
    """All runs of a fixed number of words of several texts.

    ``at`` is a run's first word, ``digest`` the hash of its words, ``mark`` the least
    hash of the few words at any place in the run, and ``place`` where that is;
    neighbouring runs mostly have the same.
    """

    at: np.ndarray
    digest: np.ndarray
    mark: np.ndarray
    place: np.ndarray


def word_runs(words: Tokens, apart: int, least: int) -> Runs:
    """The runs of ``least`` words; their marks are about ``apart`` words apart."""
    n = len(words.hash) - least + 1
    if n <= 0:
        return Runs(np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2, np.zeros(0, np.int64))
    span = SpanHasher(words.hash)
    at = np.arange(n)
    places = min(2 * apart - 1, least)
    few = np.arange(n + places - 1)
    few = span(few, few + least - places + 1)
    place = at + np.lib.stride_tricks.sliding_window_view(few, places).argmin(axis=1)
    whole = words.doc[at] == words.doc[at + least - 1]
    at, place = at[whole], place[whole]
    return Runs(at, span(at, at + least), few[place], place)


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each item of a list column, and the items."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)), lists.flatten()


def candidate_runs(docs: DataFrame, chunks: DataFrame, id: str, text: str, apart: int, least: int) -> DataFrame:
    """``doc``, ``at`` and ``digest`` of the runs outside ``chunks`` whose mark occurs more than once.

    Equal runs have equal marks, and the first place of a run is never inside a
    repeated chunk, so no repeated run is missing.
    """
    kind = docs.schema[id].dataType.simpleString()
    docs = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("doc"), F.col(text).alias("text"))

    def mark(batches):
        for batch in bounded_slices(batches, "text"):
            words = tokens(batch["text"])
            runs = word_runs(words, apart, least)
            new = np.unique(runs.place, return_index=True)[1]
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(words.doc[runs.at[new]])), pa.array(runs.mark[new].view(np.int64))], ["doc", "mark"])

    def choose(batches):
        for batch in bounded_slices(batches, "text"):
            words = tokens(batch["text"])
            runs = word_runs(words, apart, least)
            known = np.unique(batch["marks"].flatten().to_numpy(zero_copy_only=False))
            row, piece = _flat(batch["covered"])
            begin, end = (x.to_numpy(zero_copy_only=False) + words.first[row] for x in piece.flatten())
            reach = np.zeros(len(words.hash) + 1, np.int64)  # how far the chunks reach that begin at a word or before it
            np.maximum.at(reach, begin, end)
            reach = np.maximum.accumulate(reach)
            some = np.isin(runs.mark.view(np.int64), known) & (reach[runs.at] < runs.at + least)
            at = runs.at[some]
            doc = words.doc[at]
            place = pa.array((at - words.first[doc]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(doc)), place, pa.array(runs.digest[some].view(np.int64))], ["doc", "at", "digest"])

    marks = docs.mapInArrow(mark, f"doc {kind}, mark long")
    again = materialize(marks.groupBy("mark").count().where("count > 1").select("mark"), "repeated_marks")
    held = marks.join(again, "mark").groupBy("doc").agg(F.collect_set("mark").alias("marks"))
    covered = chunks.groupBy("doc").agg(F.collect_list(F.struct("piece.at", "piece.end")).alias("covered"))
    known = held.join(covered, "doc", "left")
    return docs.join(known, "doc").mapInArrow(choose, f"doc {kind}, at int, digest long")


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 6, least: int = 15, bits: int = 5) -> DataFrame:
    """Passages that a document repeats: ``id``, ``spans`` (numbers of the first word and of the one behind the last), ``sources`` and ``n_repeated`` words.

    Every run of ``least`` words belongs to its first place in the corpus, by id
    and position, and is a repetition elsewhere, whatever the white space between
    its words. Repetitions that overlap or touch are joined, so that a passage is
    found up to its last word. Where a text repeats itself at once, the first
    place stays whole. ``sources`` are earlier documents that hold the passages.

    Chunks of about ``2 ** bits`` words are compared first. Only runs that no
    repeated chunk covers are then compared one by one, and of those only the
    ones that share a mark, one in about ``words`` words, with another run.
    """
    chunks = materialize(repeated_chunks(docs, id, text, least, bits), "repeated_chunks")
    runs = materialize(candidate_runs(docs, chunks, id, text, words, least), "candidate_runs")
    first = runs.groupBy("digest").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
    first = materialize(first.where("n > 1").drop("n"), "first_runs")
    again = runs.join(first, "digest").where("struct(doc, at) > struct(first.doc, first.at)")
    begin = F.when(F.col("doc") == F.col("first.doc"), F.greatest("at", F.col("first.at") + least)).otherwise(F.col("at"))
    piece = F.struct(begin.alias("at"), (F.col("at") + least).alias("end"))
    pieces = again.select("doc", F.col("first.doc").alias("source"), piece.alias("piece")).union(chunks)
    found = pieces.groupBy("doc").agg(F.collect_list("piece").alias("pieces"), F.array_sort(F.collect_set("source")).alias("sources"))
    kind = docs.schema[id].dataType.simpleString()

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            row, pieces = _flat(batch["pieces"])
            at, end = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in pieces.flatten())
            order = np.lexsort((at, row))
            row, at, end = (x[order] for x in (row, at, end))
            far = np.maximum.accumulate(end + (row << 32)) - (row << 32)
            new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (at[1:] > far[:-1])))
            end = np.maximum.reduceat(end, new)
            n_words = np.bincount(row[new], end - at[new], batch.num_rows).astype(np.int64)
            spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (at[new], end)], ["at", "end"])
            ends = np.searchsorted(row[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.ListArray.from_arrays(pa.array(ends), spans), batch["sources"], pa.array(n_words)], ["doc", "spans", "sources", "n_repeated"])

    passages = found.mapInArrow(run, f"doc {kind}, spans array<struct<at:int,end:int>>, sources array<{kind}>, n_repeated long")
    return passages.withColumnRenamed("doc", id)


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 6, least: int = 15) -> DataFrame:
    """``docs`` without the passages that earlier ones have; adds ``n_repeated`` (words taken out) and ``repeats_of``.

    Null texts and rows with a null id stay as they are. Columns that have the
    names of the added ones already are replaced.
    """

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(x, drop):
            starts = [m.start() for m in WORD.finditer(x)]
            starts[:1], out, at = [0], [], 0  # the first word has what stands before it
            starts.append(len(x))
            for s in drop:
                out.append(x[at : starts[s["at"]]])
                at = starts[s["end"]]
            return "".join([*out, x[at:]])

        return pd.Series([x if x is None or s is None else one(x, s) for x, s in zip(texts, spans)], dtype=object)

    found = repeated_passages(docs, id, text, words, least)
    docs = docs.drop("n_repeated", "repeats_of")
    key, spans, sources, n = free_names(docs, "key", "spans", "sources", "n")
    joined = docs.join(found.select(id, "spans", "sources", "n_repeated").toDF(key, spans, sources, n), F.col(id) == F.col(key), "left")
    kept = [without(text, spans).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns]
    none = F.array().cast(f"array<{docs.schema[id].dataType.simpleString()}>")
    return joined.select(*kept, F.coalesce(n, F.lit(0)).alias("n_repeated"), F.coalesce(sources, none).alias("repeats_of"))
