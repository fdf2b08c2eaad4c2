"""Benchmark passages in training documents, found by winnowed fingerprints.

Both sides keep, of every window of neighbouring k-word hashes, the smallest.
Two texts that share a span as long as the window therefore share a fingerprint
inside it, and each shared fingerprint is extended word by word to the span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.llm.text_arrays import bounded_slices, mix, split_words, word_hashes
from collistar.sources.tables import materialize

#: Size of the filter that spares documents the fingerprints that no item can have.
FILTER_BITS = 1 << 23
BUCKET_BITS = 1 << 15

PRINTS = "array<struct<gram:long, at:int, before:array<string>, after:array<string>>>"


def _grams(hashes: np.ndarray, span: int) -> tuple[np.ndarray, int]:
    """Hashes of every run of k words, k being about half of ``span``; spans never mix."""
    k = (span + 1) // 2
    total = np.full(max(len(hashes) - k + 1, 0), span, np.uint64)
    for j in range(k):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + len(total)])
    return total, k


def _winnow(grams: np.ndarray, k: int, span: int, first: np.ndarray) -> np.ndarray:
    """Places of the smallest hash in each window of a text (the last one, if tied)."""
    wide = span - k + 1
    n = len(grams) - wide + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, place = grams[:n].copy(), np.arange(n)
    for j in range(1, wide):
        smaller = grams[j : j + n] <= best
        best[smaller] = grams[j : j + n][smaller]
        place[smaller] = np.flatnonzero(smaller) + j
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.unique(place[text[:n] == text[span - 1 : span - 1 + n]])


def _prints(texts: DataFrame, text: str, window: int, spans: list[int] | None, known: np.ndarray | None) -> DataFrame:
    """``texts`` with ``n_words`` and ``prints`` in place of ``text``.

    A print has the hash ``gram`` of k words, the number ``at`` of the first of
    them, and the words before it (nearest first) and from it on, as far as a
    span that holds all k can reach. ``spans`` are the lengths to look for, by
    default each text's own: ``window``, or all its words if it has fewer.
    """

    def run(batches):
        for batch in bounded_slices(batches, text):
            words = split_words(batch[text])
            hashes, count = word_hashes(words), np.diff(words.first)
            rows: list[list[dict]] = [[] for _ in count]
            own = np.minimum(count, window)
            for span in spans or np.unique(own[own > 0]).tolist():
                grams, k = _grams(hashes, span)
                place = _winnow(grams, k, span, words.first)
                if known is not None:
                    slot = grams[place] % np.uint64(FILTER_BITS)
                    place = place[known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
                row = np.searchsorted(words.first, place, "right") - 1
                if spans is None:
                    place, row = place[own[row] == span], row[own[row] == span]
                for p, r in zip(place.tolist(), row.tolist()):
                    a, b = int(words.first[r]), int(words.first[r + 1])
                    rows[r].append(
                        {
                            "gram": int(grams[p : p + 1].view(np.int64)[0]),
                            "at": p - a,
                            "before": [words.text(i) for i in range(p - 1, max(a, p - span + k) - 1, -1)],
                            "after": [words.text(i) for i in range(p, min(b, p + span))],
                        }
                    )
            kind = pa.struct([("gram", pa.int64()), ("at", pa.int32()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
            keys = [batch[i] for i, name in enumerate(batch.schema.names) if name != text]
            names = [name for name in batch.schema.names if name != text]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(count.astype(np.int64)), pa.array(rows, pa.list_(kind))], [*names, "n_words", "prints"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != text)
    return texts.mapInArrow(run, f"{fields}, n_words long, prints {PRINTS}")


def _filter_bits(grams: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with those set that some gram falls on, whatever the number of grams."""
    slot = F.pmod(F.conv(F.hex("gram"), 16, 10).cast("decimal(20,0)"), F.lit(FILTER_BITS).cast("decimal(20,0)")).cast("long")
    rows = (
        grams.select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / BUCKET_BITS).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.col("slot") % BUCKET_BITS).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        bitmap[row.bucket * BUCKET_BITS // 8 :][: BUCKET_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _agreeing(a: str, b: str):
    """How many words two lists share from their beginning on."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int")


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``n_hit`` and ``item_ids``.

    A word is hit if it lies in ``window`` successive words that some item has
    too, or in the whole text of an item of fewer words. ``item_ids`` lists the
    items with such words in the document, each once, sorted; items with a null
    id count for ``n_hit`` alone. Words are runs of digits, letters and non-ASCII
    characters with A-Z lowered; null and blank texts have none.
    """
    own = _prints(items.select(F.col(item_id).alias("item"), F.col(item_text).alias("body")), "body", window, None, None)
    own = own.select("item", F.least("n_words", F.lit(window)).alias("span"), F.explode("prints").alias("own"))
    own = materialize(own.select("item", "span", "own.*"), "item_prints").withColumnsRenamed({"before": "item_before", "after": "item_after"})
    spans = [int(r.span) for r in own.select("span").distinct().collect()]
    texts = docs.select(F.col(id).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("body"))
    found = _prints(texts, "body", window, spans or [window], _filter_bits(own))

    itself = F.struct(F.lit(None).cast("long").alias("gram"), F.lit(None).cast("int").alias("at"), *[F.lit(None).cast("array<string>").alias(x) for x in ("before", "after")])
    prints = found.select("doc", "version", "n_words", F.explode(F.concat(F.array(itself), "prints")).alias("x")).select("doc", "version", "n_words", "x.*")
    pairs = prints.join(own.drop("at"), "gram", "left")
    back, on = _agreeing("before", "item_before"), _agreeing("after", "item_after")
    hit = F.when(back + on >= F.col("span"), F.struct((F.col("at") - back).alias("start"), (F.col("at") + on).alias("end")))
    pairs = pairs.select("doc", "version", "n_words", "item", F.col("gram").isNull().alias("itself"), hit.alias("hit"))
    # Rows that repeat a document are counted and come back as often.
    one = pairs.groupBy("doc", "version", "n_words").agg(
        F.array_sort(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.collect_set(F.when(F.col("hit").isNotNull(), F.col("item")))).alias("item_ids"),
        F.count_if("itself").alias("copies"),
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    covered = F.aggregate(
        "hits",
        start,
        lambda acc, x: F.struct(
            (acc["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], acc["reach"]))).alias("n"),
            F.greatest(acc["reach"], x["end"]).alias("reach"),
        ),
        lambda acc: acc["n"],
    )
    whole = one.select(F.col("doc").alias(id), "version", "n_words", covered.cast("long").alias("n_hit"), "item_ids", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return whole.select(id, "version", "n_words", "n_hit", "item_ids")


def drop_contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a passage of ``items``; of rows with one id, each is judged by its own text."""
    hits = benchmark_hits(docs, items, id, text, **options).where("n_hit > 0")
    hits = materialize(hits.select(F.col(id).alias("_id"), F.col("version").alias("_version")).distinct(), "contaminated")
    same = F.col(id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_version"))
    return docs.join(hits, same, "left_anti")
