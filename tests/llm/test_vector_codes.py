"""Vector codes against plain k-means that compares every part with every entry."""

import numpy as np

from collistar.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, label int, parts string, code string"


def plain_codes(rows, n_parts=4, n_entries=256, n_rounds=4):
    fine = sorted((i, v) for i, v, *_ in rows if v is not None and None not in v and np.isfinite(v).all())
    x = np.floor(np.array([v for _, v in fine], np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(x, n_parts, axis=1):
        book = part[:n_entries].copy()
        for left in range(n_rounds, -1, -1):
            far = ((part[:, None] - book[None]) ** 2).sum(2)
            held = far.argmin(1)
            for e in set(held) if left else ():
                book[e] = part[held == e].sum(0) // (held == e).sum()
        codes.append(held)
        errors = errors + far.min(1)
        books.append(book)
    return sorted((i, bytes(c), int(e)) for (i, _), c, e in zip(fine, np.array(codes, np.uint8).T.tolist(), errors)), np.array(books)


def check(spark, rows):
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, COLUMNS))
    got = vector_codes.label_errors(found.rows).collect()
    want, books = plain_codes(rows)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in got) == want
    assert (found.codebooks == books).all()
    sums = {}
    for r in got:
        sums[r.label] = sums.get(r.label, 0) + r.error
    assert all(r.label_error == sums[r.label] for r in got)


def test_codes_match_plain_k_means(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16)) * 0.3
    rows = [(i, [float(x) for x in centres[rng.integers(40)] + rng.normal(size=16) * 0.05], int(i % 3) or None, "", "") for i in range(2500)]
    rows += [(5000 + i, rows[7][1], 1, "", "") for i in range(300)]
    odd = [None, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [0.0] * 16, [9000.0] * 16]
    rows += [(-i, v, None, "", "") for i, v in enumerate(odd)]
    check(spark, rows)


def test_few_rows(spark):
    check(spark, [(3, [0.5] * 8, 1, "", ""), (1, [0.5] * 8, None, "", ""), (2, [-0.1] * 8, None, "", "")])
    none = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "", "")], COLUMNS))
    assert vector_codes.label_errors(none.rows).collect() == [] and none.codebooks.size == 0
