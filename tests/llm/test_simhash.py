"""SimHash groups against a brute-force version."""

import random
import re

import xxhash
from corpus_rows import documents, sentence

from collistar.llm import simhash
from collistar.operators.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=3):
    """prints: [(id, fingerprint)]; the smallest id that each one reaches."""
    root = {f: f for _, f in prints}

    def top(f):
        while root[f] != f:
            f = root[f]
        return f

    values = list(root)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= bits:
                root[top(a)] = top(b)
    least = {}
    for i, f in prints:
        least[top(f)] = min(i, least.get(top(f), i))
    return [least[top(f)] for _, f in prints]


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "two words", " "]
    for _ in range(40):
        base = sentence(rng, rng.randint(3, 400)).split(" ")
        texts.append(" ".join(base))
        for _ in range(4):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    texts += ["long " * 90_000, texts[10]]
    got = sorted(simhash.near_duplicates(documents(spark, texts)).select("doc_id", simhash.as_hex("fingerprint").alias("f"), "component_id").collect())
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts, 1)]
    assert [r.f for r in got] == [f"{f:016x}" for _, f in prints]
    assert [r.component_id for r in got] == plain_groups(prints)


def test_close_pairs_of_random_bits(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values for k in (1, 2, 3, 4)]
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    rows = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    got = {(r.a, r.b) for r in simhash.close_pairs(rows).collect()}
    want = {tuple(sorted((signed[a], signed[b]))) for a in signed for b in signed if a != b and (a ^ b).bit_count() <= 3}
    assert got == want


def test_one_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d", "A b c d", None, "", "something else entirely here"])
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 3, 5]
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    repeated = docs.where("doc_id = 5").union(docs.where("doc_id = 5"))
    assert simhash.drop_near_duplicates(repeated).count() == 2
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("(id * 37) % 211 AS a", "((id + 1) * 37) % 211 AS b")
    found = connected_components(links).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}
