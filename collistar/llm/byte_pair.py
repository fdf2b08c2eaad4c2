"""Byte-level BPE: texts to token ids and back, with the vocabulary of a tokenizer file.

The vocabulary file is the JSON that the ``tokenizers`` library writes. Texts are
cut into pieces by the usual rules of byte-level vocabularies, and each distinct
piece of a part of a partition is merged once. An index maps every mergeable
pair of neighbours to all its positions; the pairs are merged in ascending rank,
a pair at all its positions together, and each merge adds the positions of the
pairs that it makes.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from collistar.llm.text_arrays import SpanHasher, bounded_slices, raw_text

DEFAULT_FILE = "byte_bpe_50k.json"
SPACE, LETTER, NUMBER, OTHER = range(4)


def vocabulary_text(path: str | None) -> str:
    """The vocabulary file, by default that in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
        return f.read()


def character_kinds() -> np.ndarray:
    """For each code point whether it is white space, a letter, a number or something else."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for start in range(0, 0x110000, 0x800):  # in small parts, of which one is the surrogates
        if start != 0xD800:
            part = np.arange(start, start + 0x800, dtype=np.uint32).tobytes().decode("utf-32-le")
            for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
                for run in regex.finditer(pattern, part):
                    kinds[start + run.start() : start + run.end()] = kind
    return kinds


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The integers start[0] .. start[0] + length[0] - 1, then those of start[1], and so on."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _places(text: str, part: str) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + len(part))


class Vocabulary:
    """Merges and tokens of one vocabulary file."""

    def __init__(self, content: str):
        found = json.loads(content)
        ids = found["model"]["vocab"]
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in found["model"]["merges"]]
        self.merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], 1 << 62)
        self.order = np.append(self.order, -1)
        self.special = {x["content"]: x["id"] for x in found["added_tokens"]}
        self.bytes = {i: bytes(map(letters.__getitem__, x)) for x, i in ids.items() if x not in self.special}
        self.bytes |= {i: x.encode() for x, i in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 if it never merges."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def merge(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces that lie end to end: piece i has the bytes from ``first[i]``; also the ids' own ``first``."""
        n = len(data)
        token = self.of_byte[data]
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[first[1:] - 1], before[first[:-1]] = -1, -1
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            rank = self.ranks(token[at], token[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, a, b in zip(rank[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
                if r not in places:
                    heapq.heappush(active, r)
                places[r].append(at[a:b])

        add(np.flatnonzero(after >= 0).astype(np.int32))
        while active:
            r = heapq.heappop(active)
            left, right, whole = self.merges[r].tolist()
            at = places.pop(r)
            at = np.sort(np.concatenate(at)) if len(at) > 1 else at[0]
            then = after[at]
            fits = (token[at] == left) & (then >= 0) & (token[then] == right)  # else an earlier merge took one of the two
            at, then = at[fits], then[fits]
            if left == right and len(at) > 1:  # of overlapping pairs the first counts
                taken, keep = -1, []
                for i, j in zip(at.tolist(), then.tolist()):
                    keep.append(i != taken)
                    taken = j if keep[-1] else -1
                at, then = at[keep], then[keep]
            beyond = after[then]
            token[at], token[then], after[at] = whole, -1, beyond
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            ahead = before[at]
            ahead = ahead[ahead >= 0]
            add(np.concatenate([ahead[token[ahead] != whole], at[beyond >= 0]]))
        left = token >= 0
        return token[left], np.concatenate([[0], np.cumsum(left)])[first]

    def encode(self, column: pa.Array, kinds: np.ndarray) -> pa.Array:
        """The token ids of each text of an Arrow column."""
        data, offsets = raw_text(column)
        joined = data.tobytes().decode()
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]
        n = len(points)
        alone = np.zeros(n + 3, bool)  # where a text, a special token or what follows one begins
        alone[offsets] = True
        whole = [(a, a + len(x)) for x in self.special for a in _places(joined, x) if not alone[a + 1 : a + len(x)].any()]
        for a, b in whole:
            alone[a] = alone[b] = True
        kind = kinds[points]
        cut = alone.copy()
        cut[1:n] |= kind[1:] != kind[:-1]
        word = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~alone[1:n]) + 1
        cut[word - 1] = True
        cut[word[points[word - 1] == 32]] = False
        quote = np.flatnonzero((points == 39) & cut[:n] & ~alone[1 : n + 1])
        next_two = np.append(points, [0, 0])
        one = quote[np.isin(next_two[quote + 1], [ord(x) for x in "stmd"])]
        two = quote[~alone[quote + 2]]
        pair = next_two[two + 1].astype(np.int64) << 32 | next_two[two + 2]
        two = two[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
        cut[one + 1], cut[one + 2] = False, True
        cut[two + 1], cut[two + 2], cut[two + 3] = False, False, True
        for a, b in whole:
            cut[a + 1 : b] = False
        start = np.flatnonzero(cut[:n])
        end = np.append(start[1:], n)

        _, example, piece = np.unique(SpanHasher(points)(start, end), return_index=True, return_inverse=True)
        length = end[example] - start[example]
        used = points[_runs(start[example], length)]
        size = 1 + (used > 0x7F).astype(np.int64) + (used > 0x7FF) + (used > 0xFFFF)
        first = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(length)])]
        ids, first = self.merge(np.frombuffer(used.tobytes().decode("utf-32-le").encode(), np.uint8), first)
        count = np.diff(first)[piece]
        ends = np.concatenate([[0], np.cumsum(count)])
        out = ids[_runs(first[piece], count)].astype(np.int32)
        marks = ends[np.searchsorted(start, offsets)]
        if whole:
            out, marks = self._with_special(out, marks, ends, start, [(a, joined[a:b]) for a, b in whole])
        return pa.ListArray.from_arrays(pa.array(marks.astype(np.int32)), pa.array(out))

    def _with_special(self, ids, marks, ends, start, whole):
        """Puts each special token's one id in place of those that its text would have."""
        keep, shift = np.ones(len(ids), bool), np.zeros(len(ids) + 1, np.int64)
        for a, token in whole:
            i = np.searchsorted(start, a)
            ids[ends[i]] = self.special[token]
            keep[ends[i] + 1 : ends[i + 1]] = False
        shift[1:] = np.cumsum(keep)
        return ids[keep], shift[marks]


def encode(docs: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in a new last column ``ids``.

    A null text, like an empty one, has no ids. The strings of the vocabulary's
    special tokens become those tokens. Repeated rows and other columns stay as
    they are; a column that is called ``ids`` already is replaced.
    ``vocabulary`` is a path on the driver.
    """
    words, kinds, docs = Vocabulary(vocabulary_text(vocabulary)), character_kinds(), docs.drop(ids)

    def run(batches):
        for batch in bounded_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, words.encode(batch[text], kinds)], [*batch.schema.names, ids])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, vocabulary: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ``ids`` in a new last column ``text``.

    Null and empty lists give an empty text, null ids and ids that the vocabulary
    lacks give nothing, and bytes that are no UTF-8 give the replacement character.
    """
    token, docs = Vocabulary(vocabulary_text(vocabulary)).bytes, docs.drop(text)

    def run(batches):
        size = np.zeros(max(token) + 2, np.int64)  # the last is that of unknown ids
        for i, x in token.items():
            size[i] = len(x)
        first = np.concatenate([[0], np.cumsum(size)])
        body = np.frombuffer(b"".join(token[i] for i in sorted(token)), np.uint8)
        for batch in batches:
            lists = batch[ids].fill_null([]) if batch[ids].null_count else batch[ids]
            for at in range(0, len(lists), 500):
                part = lists.slice(at, 500)
                found = part.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                found[(found < 0) | (found >= len(size))] = len(size) - 1
                data = body[_runs(first[found], size[found])].tobytes()
                ends = np.concatenate([[0], np.cumsum(size[found])])
                marks = ends[np.concatenate([[0], np.cumsum(part.value_lengths().to_numpy(zero_copy_only=False))])].tolist()
                texts = pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(marks, marks[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(at, 500).columns, texts], [*batch.schema.names, text])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())]))
