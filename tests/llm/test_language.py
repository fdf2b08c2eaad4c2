"""The language model: held-out texts, mixed texts, and forward-backward against all paths."""

import os
from itertools import product

import numpy as np
import pyarrow as pa
from corpus_rows import documents
from pyspark.sql import functions as F

from collistar.llm import language
from collistar.llm.text_arrays import split_words


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(1)
    scores, changes, length = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 2])
    found, moved = language.forward_backward(scores, length, changes)
    want, want_moved = np.zeros((2, 4, 3)), np.zeros((3, 3))
    for c, n in enumerate(length):
        paths = list(product(range(3), repeat=int(n)))
        weight = np.exp([sum(scores[c, t, x] for t, x in enumerate(p)) + sum(changes[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for t, x in enumerate(p):
                want[c, t, x] += w
            for a, b in zip(p, p[1:]):
                want_moved[a, b] += w
    assert np.allclose(found, want) and np.allclose(moved, want_moved)


def test_held_out_documents_and_mixed_text(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language(docs.where(~held_out))
    rows = language.identify_language(docs.where(held_out & F.col("lang").isNotNull()), model).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)

    parts = [docs.where(~held_out & (F.col("lang") == x) & (F.col("n_chars") > 300)).first().text.split()[-12:] for x in ("de", "en")]
    found = language.label_words(split_words(pa.array([" ".join(parts[0] + parts[1])])), model).argmax(axis=1)
    named = [model.languages[i] for i in found]
    assert named[:8].count("de") >= 7 and named[-8:].count("en") >= 7

    odd = documents(spark, [None, "", "12 34 !", "the " * 100_000]).withColumnRenamed("line", "score")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == "en"
    assert language.identify_language(odd.limit(0), model).count() == 0


def test_copies_count_once_and_long_texts_are_learned_whole(spark):
    copies = documents(spark, [f"common own{i}" for i in range(10) for _ in range(10)])
    assert len(language.fit_language(copies, max_rows=10).lexicon) == 1
    long = documents(spark, ["a " * 3_000 + f"later own{i}" for i in range(5)])
    assert len(language.fit_language(long).lexicon) == 2


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["text"]).withColumn("lang", F.lit(None).cast("string"))
    assert language.fit_language(docs) is None
    assert language.identify_language(docs, None).first().lang_pred == "und"
