"""Repeated lines: documents that share lines are aligned, and the later one loses what they share."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.llm.text_arrays import SpanHasher, bounded_slices, raw_text


#: Characters that don't show; a line of nothing else is blank.
BLANK = "".join(map(chr, range(33)))


def line_runs(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    """One row per document and distinct shortest run of neighbouring lines that has ``min_words`` words.

    From each line such a run goes forward, and another one back, so that any
    longer stretch of lines is made up of them. Blank lines, and white space at
    the ends of lines, are passed over. ``run`` is the hash of the lines, ``n_lines``
    their number, and ``places`` has the number of the first one (from 0, blank
    lines not counted) wherever the document has the run.
    """

    def run(batches):
        for batch in bounded_slices(batches, text):
            data, offsets = raw_text(batch[text])
            n = len(data)
            blank = np.append((data <= 32), True)
            edge = np.zeros(n + 1, bool)
            edge[offsets] = True
            start = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], np.flatnonzero(data == 10) + 1)
            start = start[(start < n)]
            end = np.append(start[1:], n)
            seen = np.flatnonzero(~blank[:n])
            first, last = np.searchsorted(seen, start), np.searchsorted(seen, end)
            full = first < last
            begin, first, last = start[full], seen[first[full]], seen[last[full] - 1] + 1
            line = SpanHasher(data)(first, last)
            words = np.concatenate([[0], np.cumsum(~blank[:n] & (blank[1:] | edge[1:]))])
            words = np.concatenate([[0], np.cumsum(words[last] - words[first])])
            begins = np.searchsorted(begin, offsets)  # the lines of text r are begins[r]:begins[r + 1]
            at = np.arange(len(line) + 1)
            ahead = np.stack([at, np.searchsorted(words, words + min_words)], axis=1)
            back = np.stack([np.searchsorted(words, words - min_words, "right") - 1, at], axis=1)
            runs = np.concatenate([ahead, back])
            runs = np.unique(runs[(runs[:, 0] >= 0) & (runs[:, 0] < runs[:, 1]) & (runs[:, 1] <= len(line))], axis=0)
            doc = np.searchsorted(begins, runs[:, 0], "right") - 1
            inside = runs[:, 1] <= begins[doc + 1]
            (a, z), doc = runs[inside].T, doc[inside]
            key = SpanHasher(line)(a, z).view(np.int64)
            order = np.lexsort((a, key, doc))
            doc, key, place, count = doc[order], key[order], (a - begins[doc])[order], (z - a)[order]
            new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]))[: len(doc)])
            places = pa.ListArray.from_arrays(pa.array(np.append(new, len(doc)).astype(np.int32)), pa.array(place.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch[id].take(pa.array(doc[new])), pa.array(key[new]), places, pa.array(count[new].astype(np.int32))],
                ["doc", "run", "places", "n_lines"],
            )

    kind = docs.schema[id].dataType.simpleString()
    return docs.where(F.col(id).isNotNull()).select(id, text).mapInArrow(run, f"doc {kind}, run long, places array<int>, n_lines int")


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by their first number, whose second numbers rise."""
    tails, ends, back = [], [], []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        tails[at : at + 1], ends[at : at + 1] = [b], [i]
        back.append(ends[at - 1] if at else -1)
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def patience_matches(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Patience diff of two sequences of (place, line): the places of the lines that it aligns.

    Lines that occur once on either side are anchors if they keep their order;
    the stretches between anchors are aligned in the same way. Without anchors,
    equal lines at the two ends of a stretch are aligned.
    """
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0][1] == b[b0][1]:
            out.append((a[a0][0], b[b0][0]))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1][1] == b[b1 - 1][1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a[a1][0], b[b1][0]))
        if a0 == a1 or b0 == b1:
            continue
        count_a, count_b = Counter(x for _, x in a[a0:a1]), Counter(x for _, x in b[b0:b1])
        at = {x: j for j, (_, x) in enumerate(b[b0:b1], b0) if count_b[x] == 1}
        anchors = _longest_rising([(i, at[x]) for i, (_, x) in enumerate(a[a0:a1], a0) if count_a[x] == 1 and x in at])
        for i, j in anchors:
            out.append((a[i][0], b[j][0]))
        if anchors:
            cuts = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, i2, j + 1, j2) for (i, j), (i2, j2) in zip(cuts, cuts[1:]) if i + 1 < i2 and j + 1 < j2]
    return sorted(out)


def _repeated_places(shared) -> list[int]:
    """Places in the later document of the lines that the runs shared by a pair cover.

    Runs that keep their order are aligned; those that cross are then paired one
    by one, so that a run stays only as often as the later document has it more.
    """
    earlier = sorted((int(p), i) for i, x in enumerate(shared) for p in x["before"])
    later = sorted((int(p), i) for i, x in enumerate(shared) for p in x["places"])
    matches = patience_matches([(n, i) for n, (_, i) in enumerate(earlier)], [(n, i) for n, (_, i) in enumerate(later)])
    found = {n for _, n in matches}
    left = Counter(i for _, i in earlier)
    left.subtract(later[n][1] for n in found)
    for n, (_, i) in enumerate(later):
        if n not in found and left[i] > 0:
            left[i] -= 1
            found.add(n)
    return sorted({later[n][0] + k for n in found for k in range(shared[later[n][1]]["n_lines"])})


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """The lines that a document repeats from earlier ones (those of smaller id).

    Returns ``id``, ``places`` (numbers of the lines to delete, from 0, blank lines
    not counted) and ``sources`` (ids of the documents that have them), for
    documents that have such lines.

    Lines count if they stand in a run of neighbouring lines that has ``min_words``
    words together and that an earlier document has as well. Every shortest run of
    that kind proposes to align each of its holders with the earliest one. So a
    document has at most two partners a line, however common a line is, no run is
    too frequent to count, and none is missed because its lines have different
    earliest holders. What a document shares with one partner is aligned by
    patience diff, whose anchors are the runs that occur once in either document.
    """
    runs = line_runs(docs, id, text, min_words)
    holders = runs.groupBy("run").agg(F.min(F.struct("doc", "places")).alias("first"), F.max("doc").alias("last"))
    holders = holders.where("first.doc < last").select("run", F.col("first.doc").alias("source"), F.col("first.places").alias("before"))
    pairs = runs.join(holders, "run").where("doc > source").groupBy("doc", "source").agg(
        F.collect_list(F.struct("before", "places", "n_lines")).alias("shared")
    )

    @F.pandas_udf("array<int>")
    def repeated(shared: pd.Series) -> pd.Series:
        return shared.map(_repeated_places)

    found = pairs.select("doc", "source", repeated("shared").alias("places"))
    return found.groupBy(F.col("doc").alias(id)).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"), F.array_sort(F.collect_set("source")).alias("sources")
    )


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """``docs`` without the lines that they repeat from earlier documents.

    A document that has nothing left but white space goes; one that was blank
    before, or has a null text or id, stays as it is. Rows that repeat an id are
    taken as one document and lose the same lines.
    """

    def without(x: str | None, places: list[int] | None) -> str | None:
        if x is None or not places:
            return x
        drop, seen, kept = set(places), -1, []
        for line in x.split("\n"):
            full = bool(line.strip(BLANK))
            seen += full
            if not full or seen not in drop:
                kept.append(line)
        return "\n".join(kept)

    def run(batches):
        for batch in bounded_slices(batches, text):
            kept = pa.array([without(x.as_py(), y.as_py()) for x, y in zip(batch[text], batch["_places"])], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text), text, kept)

    found = repeated_lines(docs, id, text, min_words).select(F.col(id).alias("_id"), F.col("places").alias("_places"))
    joined = docs.join(found, F.col(id) == F.col("_id"), "left").drop("_id")
    changed = joined.mapInArrow(run, joined.schema)
    return changed.where(F.col("_places").isNull() | F.col(text).rlike(r"[^\x00-\x20]")).select(docs.columns)
