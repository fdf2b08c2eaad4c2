"""Nearest vectors by windows on shifted Hilbert curves, completed exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.sources.tables import materialize

DIMENSIONS, BITS = 8, 7
QUERY_BLOCK = 4_000
ROW_BLOCK = 2_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below 2**bits."""
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, -1, -1):  # undo the turns and flips of each level's cube
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = x[i] >> level & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(len(x)):
            key = key << 1 | ((x[i] ^ flip) >> level & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part: not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where(finite & F.exists("vector", lambda x: x != 0))


def _best(distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, distance))[:k]


def _window_bounds(vectors: DataFrame, k: int, every: int, curves: int, window: int, size: int) -> DataFrame:
    """Per query an upper bound of the distance to its k-th neighbour.

    On each curve the rows are range-partitioned and sorted by their key; a query
    is compared with those up to ``window`` places before and after it.
    """
    rng = np.random.default_rng(11)
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :DIMENSIONS] for _ in range(curves)]
    shifts = rng.random((curves, DIMENSIONS))

    def keys(batches):
        for batch in batches:
            x = _matrix(batch["vector"])
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            for curve, (turn, shift) in enumerate(zip(turns, shifts)):
                cells = np.clip((x @ turn + 1 + shift) / 3, 0, 0.999999) * (1 << BITS)
                key = pa.array(hilbert_keys(cells, BITS))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), curve, np.int32)), key, *batch.columns], ["curve", "key", "id", "vector"])

    def search(batches):
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROW_BLOCK):
                now = pa.Table.from_batches([batch.slice(at, ROW_BLOCK)])
                table = pa.concat_tables([before, now]) if before else now
                before = table.slice(max(0, len(table) - 2 * window - 1))
                ids, curve = table["id"].to_numpy(), table["curve"].to_numpy()
                x = _matrix(table["vector"].combine_chunks())
                for i in np.flatnonzero(ids % every == 0):
                    a, b = max(0, i - window), i + window + 1
                    near = np.flatnonzero((curve[a:b] == curve[i]) & (ids[a:b] != ids[i])) + a
                    distance = np.sqrt(((x[near] - x[i]) ** 2).sum(axis=1))
                    chosen = _best(distance, ids[near], k)
                    yield pa.RecordBatch.from_pydict({"query": np.full(len(chosen), ids[i]), "id": ids[near[chosen]], "distance": distance[chosen]})

    curved = vectors.mapInArrow(keys, "curve int, key long, id long, vector array<double>")
    ordered = curved.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    found = ordered.mapInArrow(search, "query long, id long, distance double").groupBy("query", "id").agg(F.min("distance").alias("distance"))
    merged = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list("distance")), 1, k).alias("nearest"))
    return merged.where(F.size("nearest") == k).select("query", F.element_at("nearest", -1).alias("bound"))


def nearest_neighbours(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 10, every: int = 100, curves: int = 4, window: int = 200
) -> DataFrame:
    """The ``k`` nearest rows of each row whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id. Rows whose id is null
    or whose vector is null, all zero, not finite or not as long as most others
    take no part; of rows that repeat an id one counts.

    Windows on several shifted Hilbert curves give each query near rows and so a
    bound for its k-th distance. Rows then pass by in blocks, and a block is
    compared with the queries whose bound reaches into the ball around it. So
    what the windows miss is found as well, and queries are held in blocks of a
    fixed number of rows, however many there are.
    """
    clean = usable(vectors, id, vector).where("id IS NOT NULL").withColumn("vector", F.col("vector").cast("array<double>"))
    sizes = clean.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if sizes is None:
        return clean.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id), F.lit(0.0).alias("score"))
    clean = clean.where(F.size("vector") == sizes["size"]).groupBy("id").agg(F.min("vector").alias("vector"))
    clean = materialize(clean, "vectors")
    bounds = _window_bounds(clean, k, every, curves, window, sizes["size"])
    queries = clean.where(F.col("id") % every == 0).join(bounds.withColumnRenamed("query", "id"), "id", "left")
    queries = materialize(queries.select("id", "vector", F.coalesce("bound", F.lit(float("inf"))).alias("bound")), "queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK) * 2)
    found = None
    for block in range(blocks if blocks > 2 else 1):
        part = queries if blocks == 2 else queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        held = part.toArrow()
        if held.num_rows:
            near = clean.mapInArrow(_scan(held, k), "query_id long, id long, score double")
            found = near if found is None else found.union(near)
    if found is None:
        found = clean.limit(0).select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score"))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "id"))), 1, k).alias("best"))
    ranked = best.select("query_id", F.posexplode("best").alias("place", "x"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("x.id").alias(id), F.col("x.score").alias("score"))


def _scan(held: pa.Table, k: int):
    """Compares a partition with the held queries; gives the k nearest of its rows to each, if within the bound."""
    query_ids, bounds = held["id"].to_numpy(), held["bound"].to_numpy().copy()
    queries = _matrix(held["vector"].combine_chunks())

    def run(batches):
        bound, best = bounds.copy(), {}
        lengths = (queries**2).sum(axis=1)
        for batch in batches:
            for at in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(at, ROW_BLOCK)
                ids, x = part["id"].to_numpy(), _matrix(part["vector"])
                centre = x.mean(axis=0)
                radius = np.sqrt(((x - centre) ** 2).sum(axis=1).max())
                reach = np.flatnonzero(np.sqrt(((queries - centre) ** 2).sum(axis=1)) - radius <= bound * (1 + 1e-9) + 1e-9)
                squared = lengths[reach, None] + (x**2).sum(axis=1)[None, :] - 2 * queries[reach] @ x.T
                slack = 1e-9 * (1 + lengths[reach] + (x**2).sum(axis=1).max())
                close = squared <= (bound[reach] ** 2 + slack)[:, None]
                for q, row in zip(reach[close.any(axis=1)].tolist(), close[close.any(axis=1)]):
                    near = np.flatnonzero(row & (ids != query_ids[q]))
                    distance = np.sqrt(((x[near] - queries[q]) ** 2).sum(axis=1))
                    old_distance, old_ids = best.get(q, (np.zeros(0), np.zeros(0, np.int64)))
                    distance, near_ids = np.concatenate([old_distance, distance]), np.concatenate([old_ids, ids[near]])
                    chosen = _best(distance, near_ids, k)
                    best[q] = distance[chosen], near_ids[chosen]
                    if len(chosen) == k:
                        bound[q] = min(bound[q], best[q][0][-1])
        for q, (distance, ids) in best.items():
            yield pa.RecordBatch.from_pydict({"query_id": np.full(len(ids), query_ids[q]), "id": ids, "score": distance})

    return run
