"""Benchmark hits against a search of every window in every document."""

import random
import re

from corpus_rows import documents, sentence

from collistar.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        n = min(10, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if n and tuple(doc[i : i + n]) in windows:
                hit |= {*range(i, i + n)}
                found.add(item)
    return len(doc), len(hit), sorted(found)


def test_hits_match_brute_force(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.choice([1, 2, 4, 9, 10, 11, 30, 60]))) for i in range(60)]
    items += [(60, None), (61, " .. "), (62, items[20][1]), (63, "zz " * 25)]
    texts = [None, "", "!!", "zz " * 40, "zz " * 9, "word " * 60_000]
    for _ in range(150):
        parts = [sentence(rng, rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            piece = (rng.choice(items)[1] or "").split(" ")
            a = rng.randrange(len(piece))
            parts += [" ".join(piece[a : a + rng.randint(5, 40)]).upper(), sentence(rng, rng.randint(0, 5))]
        texts.append(" - ".join(parts))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.benchmark_hits(documents(spark, texts), table).collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts, 1)}


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b c", "q"])
    docs = docs.union(docs.where("doc_id = 1"))
    items = spark.createDataFrame([(1, "b"), (None, "q")], "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.benchmark_hits(docs, items).drop("version").collect())
    assert got == [(1, 3, 1, [1]), (1, 3, 1, [1]), (2, 1, 1, [])]
    assert decontamination.benchmark_hits(docs, items.limit(0)).where("n_hit = 0").count() == 3
    assert decontamination.benchmark_hits(docs.limit(0), items).count() == 0
    assert decontamination.drop_contaminated(docs, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.where("item_id IS NULL")).columns == docs.columns
