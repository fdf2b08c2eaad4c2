"""Document quality by ordinal regression on graded ratings.

One weight per hashed text feature gives a document its score s, shared by all
grades, and ordered thresholds t cut the scores into grades:
P(grade > k) = logistic(s - t[k]).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.llm.text_arrays import SpanHasher, bounded_slices, mix, raw_text, split_words

BUCKETS = 1 << 18
PREFIX_BYTES = 4
LEAST_TEXTS = 3
SPARSITY = 3e-4


class GradeModel(NamedTuple):
    """``weights`` of the feature buckets; ``thresholds`` between the grades 0, 1, 2 .."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value (log of 1 + count) of every distinct feature of the texts.

    Features are the words, their first bytes, what stands between a word and the
    next, whether a word is in capitals and whether it repeats the one before.
    """
    words = split_words(column)
    data, offsets = raw_text(column)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    lowered = SpanHasher(words.data)
    word = lowered(words.start, words.end)
    prefix = lowered(words.start, np.minimum(words.start + PREFIX_BYTES, words.end))
    text_end = offsets[row + 1]
    until = np.minimum(np.minimum(np.append(words.start[1:], len(data)), text_end), words.end + 16)
    gap = SpanHasher(data)(words.end, until)
    short = words.end - words.start < 2
    capital = (data[words.start] != words.data[words.start]) & (data[words.end - 1] != words.data[words.end - 1]) & ~short
    again = np.append(False, (word[1:] == word[:-1]) & (row[1:] == row[:-1]))[: len(word)]
    kinds = [(1, word, row), (2, prefix, row), (3, gap, row), (4, word[capital] * np.uint64(0), row[capital]), (5, word[again] * np.uint64(0), row[again])]
    bucket = np.concatenate([mix(h + np.uint64(kind)) % np.uint64(BUCKETS) for kind, h, _ in kinds]).astype(np.int64)
    key, count = np.unique(np.concatenate([r for _, _, r in kinds]) * BUCKETS + bucket, return_counts=True)
    return key // BUCKETS, key % BUCKETS, np.log1p(count)


def _tails(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for each score and k."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -30, 30)))


def _descend(grades: np.ndarray, first: np.ndarray, buckets: np.ndarray, values: np.ndarray, epochs: int, seed: int) -> GradeModel:
    """Maximum likelihood by gradient steps; rated text i has the features ``first[i]`` to ``first[i + 1]``."""
    above = grades[:, None] > np.arange(grades.max())[None, :]
    # Features of one or two texts say nothing about others, and rare grades count as much as common ones.
    values = np.where(np.bincount(buckets, minlength=BUCKETS)[buckets] >= LEAST_TEXTS, values, 0)
    worth = len(grades) / np.bincount(grades)[grades] / len(set(grades.tolist()))
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds, weights = np.log((1 - share) / share), np.zeros(BUCKETS)
    squares, shift_squares = np.full(BUCKETS, 1e-2), np.full(len(thresholds), 1.0)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(grades))
        for rows_now in np.array_split(order, max(1, len(order) // 200)):
            size = np.diff(first)[rows_now]
            at = np.repeat(first[rows_now] - np.cumsum(size) + size, size) + np.arange(size.sum())
            row = np.repeat(np.arange(len(rows_now)), size)
            b, v = buckets[at], values[at]
            scores = np.bincount(row, weights[b] * v, len(rows_now))
            # The slope of the log likelihood of a grade between two thresholds is 1 - P(> k - 1) - P(> k).
            tails = np.hstack([np.ones((len(rows_now), 1)), _tails(scores, thresholds), np.zeros((len(rows_now), 1))])
            g = grades[rows_now]
            slope = worth[rows_now] * (1 - tails[np.arange(len(g)), g] - tails[np.arange(len(g)), g + 1])
            step = np.bincount(b, slope[row] * v, BUCKETS) / len(g)
            squares += step * step
            pace = 0.1 / np.sqrt(squares)
            weights += pace * step
            weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * SPARSITY, 0)
            shift = (worth[rows_now, None] * (_tails(scores, thresholds) - above[rows_now])).mean(axis=0)
            shift_squares += shift * shift
            thresholds = np.maximum.accumulate(thresholds + 0.1 * shift / np.sqrt(shift_squares))
    # The thresholds now move to where the grades are as frequent as in the ratings.
    scores = np.bincount(np.repeat(np.arange(len(grades)), np.diff(first)), weights[buckets] * values, len(grades))
    for _ in range(200):
        thresholds = thresholds + 4 * (_tails(scores, thresholds) - above).mean(axis=0)
    return GradeModel(weights.astype(np.float32), np.maximum.accumulate(thresholds))


def fit_grades(rated: DataFrame, text: str = "text", grade: str = "grade", max_rows: int = 8_000, epochs: int = 30, seed: int = 7) -> GradeModel | None:
    """The model of integer grades from 0 in ``rated``, learned from at most ``max_rows`` of its rows.

    The rows are those whose text has the smallest hashes, so the same rated texts
    give the same model. Rows with a null text or grade are left out; without two
    different grades there is no model.
    """

    def run(batches):
        for batch in bounded_slices(batches, text):
            row, bucket, value = _features(batch[text])
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (bucket.astype(np.int32), value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch[grade].cast(pa.int32()), *lists], ["grade", "buckets", "vals"])

    known = rated.select(text, grade).where(F.col(text).isNotNull() & (F.col(grade) >= 0))
    sample = known.orderBy(F.xxhash64(text), grade).limit(max_rows)
    rows = sample.mapInArrow(run, "grade int, buckets array<int>, vals array<float>").toArrow()
    grades = rows["grade"].to_numpy()
    if len(set(grades.tolist())) < 2:
        return None
    buckets, values = (rows[x].combine_chunks() for x in ("buckets", "vals"))
    first, buckets, values = buckets.offsets.to_numpy(), buckets.flatten().to_numpy(), values.flatten().to_numpy()
    return _descend(grades, first, buckets, values, epochs, seed)


def grade_documents(docs: DataFrame, model: GradeModel | None, text: str = "text") -> DataFrame:
    """``docs`` with the ``expected_grade`` of each text and ``p_top``, the probability of the highest grade.

    A text without words, or null, has 0 for both. Without a model both are null.
    Columns that have these names already are replaced.
    """
    docs = docs.drop("expected_grade", "p_top")
    if model is None:
        return docs.select("*", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("p_top"))

    def run(batches):
        for batch in bounded_slices(batches, text):
            row, bucket, value = _features(batch[text])
            tails = _tails(np.bincount(row, model.weights[bucket] * value, batch.num_rows), model.thresholds)
            tails[np.bincount(row, minlength=batch.num_rows) == 0] = 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, -1].copy())], [*batch.schema.names, "expected_grade", "p_top"]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*fields, "expected_grade double", "p_top double"]))


def graded(docs: DataFrame, labels: DataFrame, id: str = "doc_id", max_rows: int = 8_000) -> DataFrame:
    """Rated documents: grade 0 for toxic ones, 1 for others of poor quality, 2 for good ones.

    Takes the ``max_rows`` ratings whose ids have the smallest hashes. As they are
    few, they go to the documents, whose texts stay where they are.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = labels.select(F.col(id).alias("_id"), grade.alias("grade")).where("grade IS NOT NULL")
    rated = rated.orderBy(F.xxhash64("_id"), "_id", "grade").limit(max_rows)
    return docs.join(F.broadcast(rated), F.col(id) == F.col("_id")).select("text", "grade")


def select_good(docs: DataFrame, labels: DataFrame, id: str = "doc_id", least: float = 0.5, **options) -> DataFrame:
    """The documents that are good with a probability of at least ``least``, with their grades.

    Learns from those that ``labels`` rates; without ratings of two grades all stay.
    """
    model = fit_grades(graded(docs, labels, id), **options)
    return grade_documents(docs, model).where(F.coalesce("p_top", F.lit(1.0)) >= least)
