"""Vectors as a few bytes each: the index of the nearest codebook entry for every part of a vector.

The codebooks are learned from all vectors by ball k-means. The parts that an
entry holds form a ball around it. Only entries whose centre is within twice the
ball's radius can take parts from it; a part nearer to its entry than half the way
to the next one stays without any comparison; any other part is compared with the
entries within twice its own distance, which is the ring that it lies in. The
pruning is exact: everything is worked out in whole numbers, and codes equal those
of a search through the whole codebook.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.sources.tables import materialize

SCALE = 1024

# Scaled components are held within this size, so that squared distances fit in 64 bits.
LARGEST = 1 << 27

# Up to this size floating-point products of whole numbers are exact.
EXACT_AS_FLOAT = 1 << 21

_ROWS = "vec_id bigint, label string, parts array<int>, code binary, error bigint"


class VectorCodes(NamedTuple):
    """``rows``: vec_id, label, code (a byte per part) and error; ``codebooks[part, entry]``: whole-number components."""

    rows: DataFrame
    codebooks: np.ndarray


def squared_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``x`` to every entry."""
    peak = max(abs(x).max(initial=0), abs(book).max(initial=0))
    x, book = (a.astype(np.float64 if peak < EXACT_AS_FLOAT else np.int64) for a in (x, book))
    return ((x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)).astype(np.int64)


def reassign(x: np.ndarray, held: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``x`` and its squared distance, starting from the entries that held them.

    Of entries at the same distance the one with the lower index wins.
    """
    gaps = squared_distances(book, book)
    away = ((x - book[held]) ** 2).sum(1)
    found, best = held.copy(), away.copy()
    order = np.lexsort((away, held))
    starts = np.flatnonzero(np.diff(held[order], prepend=-1))
    for ball, rows in zip(held[order[starts]], np.split(order, starts[1:])):
        reach = 4 * away[rows]
        near = np.argsort(gaps[ball], kind="stable")
        near = near[(gaps[ball, near] <= reach[-1]) & (near != ball)]
        if not len(near):
            continue
        rings = np.searchsorted(gaps[ball, near], reach, "right")  # entries that can be as near; 0 in the stable core
        edges = [0, *(1 << np.arange(9)), len(book)]
        for low, high in zip(edges, edges[1:]):
            ring = slice(*np.searchsorted(rings, [low, high], "right"))
            if ring.start == ring.stop:
                continue
            entries = np.sort(np.append(near[: rings[ring.stop - 1]], ball))
            compared = squared_distances(x[rows[ring]], book[entries])
            nearest = compared.argmin(1)
            found[rows[ring]] = entries[nearest]
            best[rows[ring]] = compared[np.arange(len(nearest)), nearest]
    return found, best


def _components(batch: pa.RecordBatch, n_parts: int) -> np.ndarray:
    flat = batch["parts"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(batch.num_rows, n_parts, -1)


def _codes(batch: pa.RecordBatch, n_parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, n_parts).astype(np.int64)


def _assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with the nearest entries of ``books``, searched from the codes that they have."""
    n_parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, held = _components(batch, n_parts), _codes(batch, n_parts)
            found = [reassign(x[:, i], held[:, i], books[i]) for i in range(n_parts)]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["parts"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(f[1] for f in found))],
                names=["vec_id", "label", "parts", "code", "error"],
            )

    return materialize(rows.mapInArrow(assign, _ROWS), "vector_codes")


def _averages(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its parts, rounded down; unused entries stay.

    A task adds up its own vectors first, so at most one row per entry and task is shuffled.
    """
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                x, held = _components(batch, n_parts), _codes(batch, n_parts)
                for i in range(n_parts):
                    np.add.at(sums[i], held[:, i], x[:, i])
                    counts[i] += np.bincount(held[:, i], minlength=n_entries)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    totals = ["n", *(f"s{i}" for i in range(width))]
    names = ["part", "entry", *totals]
    sums = rows.select("parts", "code").mapInArrow(add_up, ", ".join(f"{c} bigint" for c in names))
    added = sums.groupBy("part", "entry").agg(*[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in totals])
    books = books.copy()
    for r in added.collect():  # at most as many rows as there are entries
        books[r.part, r.entry] = [int(r[c]) // int(r.n) for c in totals[1:]]
    return books


def compress_vectors(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, n_rounds: int = 4) -> VectorCodes:
    """Codes for every row of ``vectors`` (vec_id, embedding, label), and the codebooks to read them by.

    Each component is multiplied by 1024 and rounded down. A codebook starts as the
    parts of the ``n_entries`` (256 at most) smallest ids and is averaged ``n_rounds``
    times. ``error`` is the squared distance between a vector and what its code stands for.

    Left out are vectors that are null, hold null or non-finite components, or differ
    in length from the one with the smallest id. Repeated rows are all coded. Without
    vectors there are no rows, and the codebooks are empty. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    label = F.col("label").cast("string")
    rows = vectors.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("bigint"), label.alias("label"), scaled.alias("parts"))
    rows = rows.withColumn("code", F.lit(bytes(n_parts))).withColumn("error", F.lit(0).cast("bigint"))
    first = rows.orderBy("vec_id", "parts").limit(1).collect()
    if not first:
        return VectorCodes(rows.drop("parts"), np.zeros((n_parts, 0, 0), np.int64))
    width = len(first[0].parts)
    if not width or width % n_parts:
        raise ValueError(f"vectors of {width} components can't be cut into {n_parts} equal parts")
    rows = rows.where(F.size("parts") == width)
    seeds = [r.parts for r in rows.orderBy("vec_id", "parts").limit(n_entries).collect()]
    books = np.array(seeds, np.int64).reshape(len(seeds), n_parts, -1).swapaxes(0, 1)
    for _ in range(n_rounds):
        rows = _assign(rows, books)
        books = _averages(rows, books)
    return VectorCodes(_assign(rows, books).drop("parts"), books)


def label_errors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``label_error``, the sum of the errors of all rows with the same label; nulls count as one label.

    The sums are written before they are joined, so that Spark can send them to
    every task if they are few, and can split a label with many rows if they aren't.
    """
    sums = materialize(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return rows.join(sums, rows["label"].eqNullSafe(sums["_label"])).drop("_label")
