"""Words of a whole Arrow text column as flat numpy arrays.

A word is a run of digits, Latin letters (A-Z lowered) and non-ASCII characters.
Nothing here loops over words, so a task reads megabytes of text per second
whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of several texts: ``data[start:end]`` is a word; text r has words ``first[r]:first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode()


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``size`` bytes of text, so that memory follows the longest text only."""
    for batch in batches:
        _, offsets = raw_text(batch[column])
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and where each begins; a null text is empty."""
    column = column.fill_null("") if column.null_count else column
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    data, offsets = raw_text(column)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    apart = np.ones(len(data) + 1, bool)  # apart[i]: the bytes i - 1 and i belong to different words
    apart[1:-1] = ~(inside[1:] & inside[:-1])
    apart[offsets] = True
    start = np.flatnonzero(inside & apart[:-1])
    end = np.flatnonzero(inside & apart[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finishing step of a common integer hash)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _PowerTables:
    """The first powers of the base and of its inverse, as many as any call has needed; they don't travel with a task."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return _PowerTables, ()

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(n, base))) for base in (_BASE, _BASE_INVERSE))
        return self.up, self.down


_powers = _PowerTables()


class SpanHasher:
    """64-bit hashes of any spans of an array of bytes or code points, from one pass over it."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        up, self.down = _powers.first(n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def word_hashes(words: Words) -> np.ndarray:
    return SpanHasher(words.data)(words.start, words.end)
