"""Language of every word, and so of a text, by a linear-chain conditional random field."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.llm.text_arrays import SpanHasher, Words, bounded_slices, mix, split_words

BUCKETS = 1 << 17
CHAIN = 64
LEAST_TEXTS = 3


class LanguageModel(NamedTuple):
    """Weights of the word features per language, and of each change from one language to the next."""

    languages: list[str]
    features: np.ndarray
    changes: np.ndarray
    lexicon: np.ndarray


def _word_features(words: Words, which: np.ndarray, own: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of some words, and for each bucket the place of its word in ``which``.

    A word has its first and last one to three bytes, every three bytes in a row,
    and, if it is in the lexicon, itself.
    """
    start, end = words.start[which], words.end[which]
    span, order = SpanHasher(words.data), np.arange(len(which))
    found = [(1, own, order)] if len(lexicon) else []
    if found:
        at = np.minimum(np.searchsorted(lexicon, own), len(lexicon) - 1)
        known = lexicon[at] == own
        found = [(1, own[known], order[known])]
    for n in (1, 2, 3):
        found.append((1 + n, span(start, np.minimum(start + n, end)), order))
        found.append((4 + n, span(np.maximum(end - n, start), end), order))
    count = np.maximum(end - start - 2, 0)
    word = np.repeat(order, count)
    at = np.arange(len(word)) + np.repeat(start - np.cumsum(count) + count, count)
    found.append((8, span(at, at + 3), word))
    bucket = np.concatenate([mix(h + np.uint64(kind)) % np.uint64(BUCKETS) for kind, h, _ in found])
    return bucket.astype(np.int64), np.concatenate([w for _, _, w in found])


def _sums(bucket: np.ndarray, word: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(word, w[bucket], n) for w in weights], axis=1)


def forward_backward(emissions: np.ndarray, length: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains of word scores (chain, place, language): each word's language probabilities, and the expected changes."""
    n, places, k = emissions.shape
    inside = np.arange(places)[None, :] < length[:, None]
    e = np.exp(emissions - emissions.max(axis=2, keepdims=True)) * inside[:, :, None] + ~inside[:, :, None]
    move = np.exp(changes)
    ahead, behind = np.empty_like(e), np.ones_like(e)
    ahead[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        now = (ahead[:, t - 1] @ move) * e[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        now = (behind[:, t + 1] * e[:, t + 1]) @ move.T
        behind[:, t] = np.where(inside[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    found = ahead * behind
    found /= found.sum(axis=2, keepdims=True)
    pair = ahead[:, :-1, :, None] * move * (e * behind)[:, 1:, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    return found * inside[:, :, None], (pair * inside[:, 1:, None, None]).sum(axis=(0, 1))


def _different_texts(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` different texts with the smallest hashes; only hashes are compared among all rows."""
    smallest = rows.select("hash").distinct().orderBy("hash").limit(n)
    return rows.join(F.broadcast(smallest), "hash").groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").select("text")


def fit_language(known: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 3_000, epochs: int = 6, seed: int = 5) -> LanguageModel | None:
    """Learns from at most ``max_rows`` different texts, those with the smallest hashes of their language.

    Copies count once, so that the words of a text with many copies don't pass as
    words of many texts, nor keep other texts out.

    A row's language is taken as that of its words. So that changes of language
    are learned as well, half of the chains are put together from two texts.
    Rows with a null text or language are left out; without any there is no model.
    """
    rows = known.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    languages = [r.lang for r in rows.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return None
    share = max(1, max_rows // len(languages))
    held = [_different_texts(rows.where(F.col("lang") == x), share).toArrow() for x in languages]
    truth = np.repeat(np.arange(len(languages)), [t.num_rows for t in held])
    words = split_words(pa.concat_tables(held)["text"].combine_chunks())
    own = SpanHasher(words.data)(words.start, words.end)
    doc = np.repeat(np.arange(len(truth)), np.diff(words.first))
    kinds, example, kind = np.unique(own, return_index=True, return_inverse=True)
    texts = np.bincount(np.unique(kind * len(truth) + doc) // len(truth), minlength=len(kinds))
    lexicon = kinds[texts >= LEAST_TEXTS]
    bucket, word = _word_features(words, example, kinds, lexicon)
    first = np.searchsorted(word[order := np.argsort(word, kind="stable")], np.arange(len(kinds) + 1))
    bucket = bucket[order]

    rng, half = np.random.default_rng(seed), CHAIN // 4
    pieces = [(a, min(a + half, z)) for a, z in zip(words.first.tolist(), words.first[1:].tolist()) for a in range(a, z, half)]
    weights, changes = np.zeros((len(languages), BUCKETS)), np.zeros((len(languages),) * 2)
    squares, change_squares = np.full(weights.shape, 1e-3), np.full(changes.shape, 1e-1)
    for _ in range(epochs if pieces else 0):
        mixed = rng.permutation(len(pieces))
        for some in np.array_split(mixed, max(1, len(mixed) // 400)):
            partner = np.where(rng.random(len(some)) < 0.5, rng.permutation(some), some + 1)
            chains = [np.r_[slice(*pieces[a]), slice(*pieces[b])] if b < len(pieces) else np.r_[slice(*pieces[a])] for a, b in zip(some, partner)]
            length = np.array([len(x) for x in chains])
            at = np.concatenate(chains)
            used, of = np.unique(kind[at], return_inverse=True)
            size = first[used + 1] - first[used]
            feature = np.repeat(first[used] - np.cumsum(size) + size, size) + np.arange(size.sum())
            owner = np.repeat(np.arange(len(used)), size)
            inside = np.arange(length.max())[None, :] < length[:, None]
            scores = np.zeros((*inside.shape, len(languages)))
            scores[inside] = _sums(bucket[feature], owner, len(used), weights)[of]
            found, moved = forward_backward(scores, length, changes)
            right = np.zeros_like(scores)
            right[inside, truth[doc[at]]] = 1
            wrong = (right - found)[inside]
            seen = np.einsum("ntk,ntl->kl", right[:, :-1], right[:, 1:])
            for k in range(len(languages)):
                step = np.bincount(bucket[feature], np.bincount(of, wrong[:, k], len(used))[owner], BUCKETS) / len(some)
                squares[k] += step**2
                weights[k] += 0.1 * step / np.sqrt(squares[k])
            step = (seen - moved) / len(some)
            change_squares += step**2
            changes += 0.1 * step / np.sqrt(change_squares)
    return LanguageModel(languages, weights.astype(np.float32), changes, lexicon)


def label_words(words: Words, model: LanguageModel) -> np.ndarray:
    """The probability of each language for each word, in chains of up to ``CHAIN`` words of one text."""
    own = SpanHasher(words.data)(words.start, words.end)
    kinds, example, kind = np.unique(own, return_index=True, return_inverse=True)
    scores = _sums(*_word_features(words, example, kinds, model.lexicon), len(kinds), model.features)
    count = np.diff(words.first)
    chains = -(-count // CHAIN)
    begin = np.repeat(words.first[:-1] - CHAIN * (np.cumsum(chains) - chains), chains) + CHAIN * np.arange(chains.sum())
    length = np.minimum(np.repeat(words.first[1:], chains) - begin, CHAIN)
    out = np.zeros((len(own), len(model.languages)))
    for at in range(0, len(begin), 2_000):
        some, size = begin[at : at + 2_000], length[at : at + 2_000]
        inside = np.arange(size.max())[None, :] < size[:, None]
        place = (some[:, None] + np.arange(size.max()))[inside]
        part = np.zeros((*inside.shape, len(model.languages)))
        part[inside] = scores[kind[place]]
        out[place] = forward_backward(part, size, model.changes)[0][inside]
    return out


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the language of most words of the text, and ``score``, its share of them.

    The share counts each word by its probability. A text without letters, or
    null, is ``und`` with score 0, as is every text if there is no model. Columns
    that have these names already are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches):
        for batch in bounded_slices(batches, text):
            words = split_words(batch[text])
            sums = np.zeros((batch.num_rows, len(model.languages)))
            if len(words.start):
                row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
                sums = np.stack([np.bincount(row, p, batch.num_rows) for p in label_words(words, model).T], axis=1)
            share = sums / np.maximum(np.diff(words.first), 1)[:, None]
            best = pa.array(model.languages, pa.string()).take(pa.array(share.argmax(axis=1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, best, pa.array(np.minimum(share.max(axis=1), 1))], [*batch.schema.names, "lang_pred", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    found = docs.mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double"]))
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"), "score": F.when(letters, F.col("score")).otherwise(0.0)})
