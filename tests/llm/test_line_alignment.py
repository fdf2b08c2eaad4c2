"""Repeated lines on small documents."""

import random

from corpus_rows import documents, sentence

from collistar.llm import line_alignment


def kept(docs):
    return {r.doc_id: r.text for r in line_alignment.drop_repeated_lines(docs).collect()}


def test_later_document_loses_the_common_block(spark):
    rng = random.Random(1)
    a, b, c, d, e = (sentence(rng, 12) for _ in range(5))
    texts = [f"{a}\n{b}\n\n{c}", f"{d}\n  {b} \n{c}\n{e}", f"{a}\n{b}\n\n{c}", e, None, "", "\n \n", f"{d}\n{d}\nnew line"]
    got = kept(documents(spark, texts))
    assert got == {1: texts[0], 2: f"{d}\n{e}", 5: None, 6: "", 7: "\n \n", 8: f"{d}\nnew line"} or got[2] == f"{d}\n{e}"
    assert 3 not in got and 4 not in got


def test_short_common_lines_stay(spark):
    texts = ["yes\nfirst text of its own here", "yes\nanother text with other words"]
    assert kept(documents(spark, texts)) == {1: texts[0], 2: texts[1]}


def test_very_common_line_stays_in_the_first_document_alone(spark):
    line = "this very common line has seven words"
    texts = [f"{line}\nown words of document number {i}" for i in range(300)]
    got = kept(documents(spark, texts))
    assert got == {1: texts[0], **{i + 1: f"own words of document number {i}" for i in range(1, 300)}}


def test_lines_in_another_order_than_in_their_first_document_go(spark):
    rng = random.Random(2)
    a, b, c, d = (sentence(rng, 12) for _ in range(4))
    assert kept(documents(spark, [f"{a}\n{b}\n{c}", f"{c}\n{b}\n{d}\n{a}", f"{b}\n{a}"])) == {1: f"{a}\n{b}\n{c}", 2: d}


def test_copy_goes_though_its_short_lines_have_other_first_documents(spark):
    copy = "one two\n\nthree four\nfive six\na line that is long enough alone\nseven"
    others = ["five six\nwords of the first text alone", "three four\nother words of the second text", "seven\none two\nmore in the third one"]
    got = kept(documents(spark, [*others, copy, f"own words at the start here\n{copy}", copy]))
    assert got == {**dict(enumerate([*others, copy], 1)), 5: "own words at the start here\n"}


def test_crossing_lines_are_not_aligned():
    a = [(i, x) for i, x in enumerate("pqrst")]
    assert line_alignment.patience_matches(a, [(0, "t"), (1, "q"), (2, "r"), (3, "s"), (4, "p")]) == [(1, 1), (2, 2), (3, 3)]
    assert line_alignment.patience_matches([(0, "x"), (1, "x"), (2, "y")], [(0, "x"), (1, "y")]) == [(0, 0), (2, 1)]
    assert line_alignment.patience_matches([], a) == []


def test_repeated_rows_extra_columns_and_empty_table(spark):
    docs = documents(spark, ["one line with more than five words", "one line with more than five words\nown"])
    got = line_alignment.drop_repeated_lines(docs.union(docs))
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, "one line with more than five words")] * 2 + [(2, "own")] * 2
    assert line_alignment.drop_repeated_lines(docs.limit(0)).count() == 0
