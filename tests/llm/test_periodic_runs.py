"""Runs of repeated words against a search through every stretch."""

import numpy as np

from collistar.llm import periodic_runs
from tests.llm.corpus_rows import documents


def every_run(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q - i), q)
            i = max(end, i + 1)
    return sorted((s, length, q) for (s, length), q in found.items())


def test_match_lengths():
    rng = np.random.default_rng(1)
    for n, kinds in ((40, 1), (300, 2), (500, 50), (700, 1)):
        words = rng.integers(0, kinds, n)
        words[n // 2 :] = words[: n - n // 2]
        match = periodic_runs.MatchLengths(words)
        a, b = np.sort(rng.integers(0, n, (2, 2000)), axis=0)
        a, b = a[a < b], b[a < b]
        want = [next((k for k in range(n - y) if words[x + k] != words[y + k]), n - y) for x, y in zip(a, b)]
        assert match(a, b).tolist() == want


def test_runs_match_a_full_search():
    rng = np.random.default_rng(2)
    for trial in range(300):
        words = rng.integers(0, rng.choice([1, 2, 3, 30]), rng.integers(0, 150))
        if trial % 2 and len(words):
            unit = rng.integers(0, 9, rng.integers(1, 20))
            at = rng.integers(0, len(words))
            words = np.concatenate([words[:at], np.tile(unit, 6)[: rng.integers(1, 6 * len(unit))], words[at:]])
        assert list(map(tuple, periodic_runs.find_runs(words).tolist())) == every_run(words.tolist())


def test_long_text_of_one_word():
    assert periodic_runs.find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]


def test_collapsed_texts(spark):
    texts = [None, "", " \n ", "a b c", "say it " * 5 + "now", "x y " * 6, "no no no no no", "no no\tno\nno no no yes"]
    docs = documents(spark, texts + texts[4:5])
    rows = sorted((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(docs).collect())
    assert rows == [
        (1, [], ""),
        (2, [], ""),
        (3, [], ""),
        (4, [], "a b c"),
        (5, [(0, 10, 2)], "say it now"),
        (6, [(0, 6, 1)], "x y"),
        (7, [], "no no no no no"),
        (8, [(0, 6, 1)], "no yes"),
        (9, [(0, 10, 2)], "say it now"),
    ]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
