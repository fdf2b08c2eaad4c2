"""Near-duplicate documents by SimHash fingerprints and a pivot distance table."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.operators.components import connected_components
from collistar.llm.text_arrays import bounded_slices
from collistar.sources.tables import materialize

SEED = 42
PIVOTS = 8


def _shingle_hashes(text: str, size: int) -> list[int]:
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    last = end[min(size, len(words)) - 1 :].tolist()
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip((end - length).tolist(), last)]


def _fingerprint(text: str | None, size: int) -> int:
    hashes = _shingle_hashes(text or "", size)
    if not hashes:
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint``, the 64-bit SimHash of ``text`` as a long, of every row.

    Words are runs without ASCII white space, A-Z lowered. Each run of ``shingle``
    words, repeats included, votes with its XXH64 hash; a text of fewer words
    votes as a whole, and one without words (or null) has fingerprint 0.
    """

    def run(batches):
        for batch in bounded_slices(batches, text):
            found = [_fingerprint(x.as_py(), shingle) for x in batch[text]]
            yield pa.RecordBatch.from_arrays([batch[id], pa.array(found, pa.int64())], [id, "fingerprint"])

    return docs.select(id, text).mapInArrow(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, fingerprint long")


def as_hex(column):
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def _pivots() -> list[int]:
    """Reference fingerprints that lie far apart: stripes of 1, 2, 4 .. set bits, and their sums."""
    stripes = [sum(1 << b for b in range(64) if b >> k & 1) for k in range(6)]
    found = [0, *stripes, stripes[0] ^ stripes[3] ^ stripes[5]][:PIVOTS]
    return [x - (1 << 64) if x >> 63 else x for x in found]


def close_pairs(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``fingerprint`` that differ in at most ``bits`` bits.

    The 64 bits are cut into ``bits`` + 2 blocks, of which a close pair shares at
    least two; so pairs are sought among fingerprints with two equal blocks. Each
    fingerprint carries its distances to the pivots: by the triangle inequality a
    pair whose distances to some pivot differ by more than ``bits`` is no close
    pair. Only what is left has its own distance taken.
    """
    blocks = [(64 * i // (bits + 2), 64 * (i + 1) // (bits + 2)) for i in range(bits + 2)]
    masks = [sum(((1 << b - a) - 1) << a for a, b in pair) for pair in combinations(blocks, 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    fp = F.col("fingerprint")
    table = prints.select("fingerprint").distinct().select(
        fp,
        *[F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("byte").alias(f"p{i}") for i, p in enumerate(_pivots())],
        F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key"),
    )
    a, b = table.alias("a"), table.alias("b")
    near = reduce(
        lambda x, y: x & y,
        [F.abs(F.col(f"a.p{i}") - F.col(f"b.p{i}")) <= bits for i in range(len(_pivots()))],
    )
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= bits
    same = (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key"))
    pairs = a.join(b, same & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near & close)
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest id that links reach, the document's own
    included. Copies share a fingerprint and are never paired with each other.
    Rows with a null id take part; only a group without any other id has a null
    ``component_id``.
    """
    prints = materialize(fingerprints(docs, id, text, shingle), "fingerprints")
    own = prints.groupBy("fingerprint").agg(F.min(id).alias("least"))
    linked = connected_components(close_pairs(prints, bits)).withColumnRenamed("node", "fingerprint")
    classes = own.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` without those that link to a document of smaller id; rows of one id stay or go together."""
    found = near_duplicates(docs, id, text, shingle, bits)
    later = found.where(~F.col(id).eqNullSafe(F.col("component_id"))).select(F.col(id).alias("_later")).distinct()
    return docs.join(materialize(later, "near_copies"), F.col(id).eqNullSafe(F.col("_later")), "left_anti")
