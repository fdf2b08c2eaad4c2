"""BPE against the tokenizers library, and exact round trips."""

import os
import random

import pytest
from corpus_rows import documents
from tokenizers import Tokenizer

from collistar.llm import byte_pair

PARTS = ["'s", "'", "re", "ll", " ", "  ", "\n", "\t", "a", "aaaa", "1", "é", "²", "日本", "!", "<|endoftext|>", "<|endof", "😀", " ", "the", "\x1c", "'d", "T", "́"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 15))) for _ in range(3000)]
    return [*made, "", None, "a" * 50_000, "one two " * 30_000, "same", "same"]


def test_ids_match_the_library_and_decode_to_the_text(spark, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.DEFAULT_FILE))
    docs = documents(spark, texts).withColumnRenamed("line", "ids")
    rows = byte_pair.decode(byte_pair.encode(docs)).select("doc_id", "ids", "decoded").collect()
    got = {r.doc_id: r for r in rows}
    want = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert len(rows) == len(texts)
    for i, (text, encoded) in enumerate(zip(texts, want), 1):
        assert got[i].ids == encoded.ids
        assert got[i].decoded == (text or "")


def test_unknown_ids_and_broken_bytes(spark):
    rows = spark.createDataFrame([(1, [0, 10**6, None, -5, 0]), (2, None), (3, []), (4, [188])], "n int, ids array<int>")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.DEFAULT_FILE))
    got = {r.n: r.decoded for r in byte_pair.decode(rows).collect()}
    assert got == {1: "!!", 2: "", 3: "", 4: library.decode([188])}


def test_empty_table(spark):
    assert byte_pair.encode(documents(spark, [])).count() == 0
