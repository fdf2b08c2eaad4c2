"""Mixing sources: exact targets, whole copies, small errors."""

import random

import pytest

from collistar.llm import source_mix
from tests.llm.corpus_rows import documents


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Shares by weight, what is above a limit dealt out again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}
        left = sum(sizes.values()) - sum(target.values())


def mixed(spark, rows, **options):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, size string, share int")
    return source_mix.mix_sources(table, **options).collect()


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["b"] * 12 + ["a", "é", "", None]), "w " * int(rng.paretovariate(2) * 20), "", 0) for i in range(15000)]
    rows += [(9000, "tiny", "one two", "", 0), (9001, "blank", None, "", 0), (None, "b", "x y", "", 0), (None, "b", "x y", "", 0)]
    found = mixed(spark, rows, block_size=100)  # three levels
    assert len(found) == len(rows)
    sizes = {}
    for _, source, text, _, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = expected_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert all(r.target == pytest.approx(want[source]) for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= max(10, 0.005 * want[source])
        share = want[source] / size if size else 0
        assert all(r.taken == r.copies * r.size and share - 1 < r.copies < share + 1 and r.copies <= 3 for r in own)
    assert sorted(map(str, found)) == sorted(map(str, mixed(spark, rows[::-1], block_size=100)))


def test_few_rows(spark):
    assert mixed(spark, []) == []
    assert [r.taken for r in mixed(spark, [(1, None, None, "", 0)])] == [0]
    assert [r.taken for r in mixed(spark, [(1, "a", "one two", "", 0)])] == [2]


def test_documents_keep_their_expected_share(spark):
    """Over many equal documents as many are repeated as the share says."""
    docs = documents(spark, ["w w w"] * 4000 + ["v v v"] * 2000)
    docs = docs.withColumn("source", docs.doc_id.between(1, 4000).cast("string"))
    copies = [r.copies for r in source_mix.mix_sources(docs).where("source = 'false'").collect()]
    assert sum(copies) == 2000 and set(copies) == {1}
