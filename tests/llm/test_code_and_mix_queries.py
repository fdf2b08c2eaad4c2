"""The queries that digest vector codes and source mixes, on small tables."""

import hashlib
import tempfile

import numpy as np

from collistar.llm import queries
from tests.llm.corpus_rows import documents
from tests.llm.test_vector_codes import plain_codes


def test_vector_code_errors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v], int(i % 2) or None) for i, v in enumerate(rng.normal(size=(600, 8)))]
    root = tempfile.mkdtemp(prefix="codes-")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    codes, books = plain_codes(rows)
    digest = hashlib.sha256(",".join(str(x) for part in books.tolist() for entry in part for x in entry).encode()).hexdigest()
    sums = [sum(e for i, _, e in codes if i % 2 == odd) for odd in (0, 1)]
    got = sorted(map(tuple, queries.vector_code_errors(spark, root).collect()))
    assert got == [(i, c.hex(), e, sums[i % 2], digest) for i, c, e in codes]


def test_source_mixture(spark):
    root = tempfile.mkdtemp(prefix="mix-")
    documents(spark, ["one two three", None, "", "four five"]).write.parquet(f"{root}/documents.parquet")
    got = sorted((r.doc_id, r["size"], r.source_size, r.target, r.taken) for r in queries.source_mixture(spark, root).collect())
    assert got == [(1, 3, 5, 5.0, 3), (2, 0, 5, 5.0, 0), (3, 0, 5, 5.0, 0), (4, 2, 5, 5.0, 2)]
