"""Small made-up documents that the corpus tests build."""

from __future__ import annotations

import random

WORDS = "the sun river of stone and light small window green paper morning with over cold bread é日本 Ärger 42".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def documents(spark, texts, first=1):
    """Rows of the documents table, with a column that operators use as a name of their own."""
    rows = [(i, t, "en", "made-up", len(t or ""), f"x{i}") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, line string")
