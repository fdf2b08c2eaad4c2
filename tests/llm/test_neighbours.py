"""Nearest neighbours against brute force, and the curve itself."""

import numpy as np

from collistar.llm import neighbours


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def check(spark, rows, k=10):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, query_id string")
    got = {}
    for r in neighbours.nearest_neighbours(table, k=k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    fine = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 16}
    want = {q: sorted((float(np.sqrt(((v - fine[q]) ** 2).sum())), i) for i, v in fine.items() if i != q)[:k] for q in fine if q % 100 == 0}
    assert {q: [i for _, i in x] for q, x in got.items()} == {q: [i for _, i in x] for q, x in want.items() if x}
    assert all(abs(a - b) < 1e-12 for q in got for (a, _), (b, _) in zip(got[q], want[q]))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v], "") for i, v in enumerate(rng.normal(size=(1500, 16)))]
    same = [0.5] * 16
    rows += [(2000 + i, same, "") for i in range(500)]
    rows += [(5000, None, ""), (5100, [0.0] * 16, ""), (5200, [1.0, None] * 8, ""), (5300, [float("nan")] * 16, ""), (5400, [1.0], ""), (5500, [float("inf")] * 16, ""), (5600, [], "")]
    check(spark, rows + rows[:3])


def test_few_rows(spark):
    check(spark, [(100, [1.0] * 16, ""), (2, [2.0] * 16, ""), (3, [2.0] * 16, "")])
    check(spark, [(100, [1.0] * 16, "")])
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(table).count() == 0
