"""The last stage of the corpus pipeline on small documents."""

from corpus_rows import documents

import corpus_pipeline


def test_last_stage_adds_tokens_and_the_text_they_decode_to(spark):
    texts = ["Plain words, 42 of them.", "Ärger\n 日本", ""]
    name, stage = corpus_pipeline.STAGES[-1]
    got = stage(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [r.decoded for r in got] == [r.text for r in got] == texts
    assert [r.n_tokens for r in got] == [len(r.ids) for r in got] and got[0].n_tokens > 0
