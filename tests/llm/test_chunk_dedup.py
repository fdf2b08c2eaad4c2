"""Repeated passages on small documents."""

import random

import pyarrow as pa
from corpus_rows import documents, sentence
from pyspark.sql import functions as F

from collistar.llm import chunk_dedup


def test_passage_is_found_wherever_it_stands(spark):
    rng = random.Random(4)
    passage = " ".join(f"{w}{rng.randrange(1000)}" for w in sentence(rng, 80).split())
    own = [" ".join(f"{w}{rng.randrange(10**6)}" for w in sentence(rng, 60).split()) for _ in range(8)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {own[3]} {passage}", f"{passage}\n{own[4]}", own[5], None, "", own[6], own[6]]
    got = {r.doc_id: r for r in chunk_dedup.drop_repeated_passages(documents(spark, texts).withColumnRenamed("line", "repeats_of")).collect()}
    for i in (1, 4, 5, 6, 7):
        assert got[i].text == texts[i - 1] and got[i].n_repeated == 0 and got[i].repeats_of == []
    for i, kept in ((2, f"{own[2]} {own[3]}"), (3, own[4])):
        assert got[i].repeats_of == [1] and 40 <= got[i].n_repeated <= 80
        assert kept in got[i].text and len(got[i].text.split()) == len(texts[i - 1].split()) - got[i].n_repeated
    assert got[8].text == "" and got[8].repeats_of == [7]


def test_very_common_passage_and_long_text(spark):
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [f"{passage} own{i}" for i in range(200)] + [" ".join(map(str, range(40_000)))]
    got = chunk_dedup.drop_repeated_passages(documents(spark, texts)).where("n_repeated > 0").collect()
    assert len(got) == 199 and {tuple(r.repeats_of) for r in got} == {(1,)}


def test_short_passages_go_whole_and_shorter_ones_stay(spark):
    texts = []
    for i in range(60):
        passage = " ".join(f"p{i}x{j}" for j in range(15 if i % 2 else 14))
        texts += [f"a{i} {passage} b{i}", f"c{i} d{i} {passage} e{i}"]
    got = {r.doc_id: (r.text, r.n_repeated) for r in chunk_dedup.drop_repeated_passages(documents(spark, texts)).collect()}
    for i in range(60):
        assert got[2 * i + 1] == (texts[2 * i], 0)
        assert got[2 * i + 2] == ((f"c{i} d{i} e{i}", 15) if i % 2 else (texts[2 * i + 1], 0))


def test_text_that_repeats_itself_keeps_the_first_place(spark):
    got = chunk_dedup.drop_repeated_passages(documents(spark, ["la " * 100])).first()
    assert (got.text.split(), got.n_repeated) == (["la"] * 15, 85)


def without_repeated_runs(texts, least=15):
    """Each text's words less those in a run that stands earlier, found by looking at every run."""
    first, kept = {}, []
    for i, text in enumerate(texts):
        words = (text or "").split()
        drop = set()
        for at in range(len(words) - least + 1):
            doc, place = first.setdefault(tuple(words[at : at + least]), (i, at))
            if (doc, place) != (i, at):
                drop.update(range(max(at, place + least) if doc == i else at, at + least))
        kept.append([w for j, w in enumerate(words) if j not in drop])
    return kept


def test_same_result_as_a_search_through_all_runs(spark):
    rng = random.Random(8)
    own = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    texts = [own(rng.choice([5, 40, 300, 900])) for _ in range(30)]
    for _ in range(90):
        words = rng.choice(texts).split()
        a = rng.randrange(len(words))
        part = words[a : a + rng.choice([10, 15, 16, 60, 400])] if rng.random() < 0.6 else words
        part = [own(1) if rng.random() < 0.01 else w for w in part]  # near copies
        texts.append(rng.choice(["", own(7), own(70)]) + " " + " \n".join(part) + rng.choice(["", " " + own(9)]))
    texts += [f"{own(5)} {texts[3]} {own(3)} {texts[3]}", "x y " * 60]
    docs = documents(spark, texts).withColumn("_key", F.lit(1)).withColumn("spans", F.lit(2))
    got = chunk_dedup.drop_repeated_passages(docs).orderBy("doc_id").collect()
    want = without_repeated_runs(texts)
    assert [r.text.split() for r in got] == want
    assert [r.n_repeated for r in got] == [len(t.split()) - len(w) for t, w in zip(texts, want)]
    assert sum(r.n_repeated > 0 for r in got) > 50


def test_chunks_resist_an_insertion():
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    ends = lambda w: set(chunk_dedup.chunk_ends(chunk_dedup.tokens(pa.array([" ".join(w)])), 5).tolist())
    before, after = ends(words), {e - 1 for e in ends([*words[:1500], "new", *words[1500:]]) if e > 1500}
    assert 50 < len(before) < 150 and {e for e in before if e > 1510} == {e for e in after if e > 1510}


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [" ".join(f"a{i}" for i in range(50))])
    assert [r.n_repeated for r in chunk_dedup.drop_repeated_passages(docs.union(docs)).collect()] == [0, 0]
    assert chunk_dedup.drop_repeated_passages(docs.limit(0)).count() == 0
