"""Stretches of a text that repeat the same words four times or more.

A run with period q has a word at every second multiple of q from which at least q
words are the same q words later. So candidates come from a grid for each period,
which is about n log n places for n words, and most fail on three comparisons. For
the others the length of the match is asked of an index: of all suffixes only those
at the places of a difference cover are sorted; any two places reach such places
together within a few words, and from there the answer is the smallest match
between neighbours in the sorted order, read from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from collistar.llm.text_arrays import bounded_slices

LEAST_REPEATS = 4
LEAST_WORDS = 6

# Every difference modulo 31 occurs between two of these numbers.
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

# Places or pairs that are compared at a time.
_AT_ONCE = 1 << 18


def _together() -> np.ndarray:
    """For each difference d of two places, the number r in the cover for which r + d is in it too."""
    r = np.zeros(MODULUS, np.int64)
    for a in COVER:
        r[(COVER - a) % MODULUS] = a
    return r


_SHARED = _together()


def _first_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per row the number of equal items before the first different one."""
    differs = a != b
    return np.where(differs.any(1), differs.argmax(1), a.shape[1])


class MatchLengths:
    """How many words from two places on are the same."""

    def __init__(self, words: np.ndarray):
        n = self.n = len(words)
        self.words = np.concatenate([words + 1, np.zeros(2 * MODULUS, words.dtype)]).astype(np.int32)
        self.windows = np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)
        places = np.flatnonzero(np.isin(np.arange(n + MODULUS) % MODULUS, COVER))  # the last ones lie behind the text
        index = np.full(n + 2 * MODULUS, len(places) - 1)
        index[places] = np.arange(len(places))
        # Ranks by the first 31 words, then by twice as many each time.
        rank = np.unique(np.ascontiguousarray(self.windows[places].astype(">i4")).view(f"V{4 * MODULUS}").ravel(), return_inverse=True)[1]
        steps, length = [(MODULUS, rank)], MODULUS
        while length < n:
            following = rank[index[np.minimum(places + length, places[-1])]]
            rank = np.unique(rank.astype(np.int64) * (len(places) + 1) + following, return_inverse=True)[1]
            length *= 2
            steps.append((length, rank))
        order = np.lexsort((-places, rank))
        self.position = np.empty(n + 2 * MODULUS, np.int64)
        self.position[places[order]] = np.arange(len(places))
        self.table = [self._neighbours(places[order], index, steps)]
        while 2 << (len(self.table) - 1) <= len(self.table[0]):
            last, half = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, places: np.ndarray, index: np.ndarray, steps: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Equal words of each suffix and the next one in sorted order."""
        a, b = places[:-1].copy(), places[1:].copy()
        for length, rank in reversed(steps):
            inside = np.maximum(a, b) + length <= self.n
            same = inside & (rank[index[np.where(inside, a, 0)]] == rank[index[np.where(inside, b, 0)]])
            a[same] += length
            b[same] += length
        return a - places[:-1] + self._direct(a, b)

    def _direct(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words among the next 31, none of them behind the text."""
        found = np.empty(len(a), np.int64)
        for i in range(0, len(a), _AT_ONCE // MODULUS):
            at = slice(i, i + _AT_ONCE // MODULUS)
            found[at] = _first_difference(self.windows[a[at]], self.windows[b[at]])
        return np.minimum(found, np.maximum(self.n - np.maximum(a, b), 0))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, where a < b."""
        ahead = (_SHARED[(b - a) % MODULUS] - a) % MODULUS  # words until both places are in the cover
        near = self._direct(a, b)
        far = np.flatnonzero((near >= ahead) & (b + ahead < self.n))
        low, high = np.sort([self.position[(a + ahead)[far]], self.position[(b + ahead)[far]]], axis=0)
        power = np.log2(high - low).astype(np.int64)
        found = near.copy()
        for k in np.unique(power):
            row, at = self.table[k], power == k
            found[far[at]] = ahead[far[at]] + np.minimum(row[low[at]], row[high[at] - (1 << k)])
        return found


def _grid(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods from which a whole period might be repeated."""
    n = len(words)
    periods = np.arange(1, n // LEAST_REPEATS + 1)
    amounts = (n - 2 * periods) // (2 * periods) + 1
    ends = np.cumsum(amounts)
    at = 0
    while at < len(periods):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _AT_ONCE, "right")))
        amount = amounts[at:to]
        p = np.repeat(periods[at:to], amount)
        i = 2 * p * (np.arange(len(p)) - np.repeat(np.cumsum(amount) - amount, amount))
        same = words[i] == words[i + p]
        i, p = i[same], p[same]
        middle, last = i + p // 2, i + p - 1
        same = (words[middle] == words[middle + p]) & (words[last] == words[last + p])
        i, p = i[same], p[same]
        yield i, p
        at = to


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, length and period, by start and then period, for an array of word numbers.

    A run has its smallest period q, at least 6 words and 4 q, and can't be longer in either direction.
    """
    found, match = [], None
    for i, p in _grid(words) if len(words) >= LEAST_WORDS else ():
        if not len(i):
            continue
        match = match or MatchLengths(words)
        length = match(i, i + p)
        i, p, length = (x[length >= p] for x in (i, p, length))
        # Of places in a row within one run the first is enough.
        follows = (np.diff(i, prepend=-1) == 2 * p) & (np.diff(p, prepend=0) == 0) & (np.roll(length, 1) >= 2 * p)
        i, p = i[~follows], p[~follows]
        # The start lies less than two periods before; halve the range until it is found.
        low, high = np.maximum(i - 2 * p, -1), i.copy()
        while len(i) and (high - low > 1).any():
            middle = np.where(high - low > 1, (low + high) // 2, high)
            reaches = match(middle, middle + p) >= i - middle
            low, high = np.where(reaches, low, middle), np.where(reaches, middle, high)
        found.append(np.stack([high, match(high, high + p) + p, p], axis=1))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period is found with the same start and length.
    return runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(1)]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run, behind its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:n] > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its ``runs`` and the text that keeps one period of each.

    Words are what white space (space, tab and line ends) separates, compared exactly
    and numbered from 0. ``runs`` has start, length and period, by start and then
    period. ``text`` joins the words that are left by one space; a text that is null,
    empty or blank has no runs and becomes empty. Repeated rows each give a row. Other
    columns are left out.
    """
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            texts, found = [], []
            for text in batch["text"].cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                runs = find_runs(pd.factorize(np.array(words, object))[0].astype(np.int64)) if words else np.zeros((0, 3), np.int64)
                if len(runs):
                    words = [words[i] for i in np.flatnonzero(~repeated_words(runs, len(words)))]
                texts.append(b" ".join(words))
                found.append(runs)
            runs = np.concatenate(found)
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run))
            )
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
