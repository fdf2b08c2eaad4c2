"""The corpus operators applied to whole tables: functions of (spark, folder with the tables)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collistar.llm import (
    byte_pair,
    chunk_dedup,
    decontamination,
    language,
    line_alignment,
    neighbours,
    periodic_runs,
    quality,
    simhash,
    source_mix,
    surrogates,
    vector_codes,
)
from collistar.sources.raw import read_table


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many of its words lie in benchmark passages, and whose they are."""
    hits = decontamination.benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that the rated ones speak for, with their expected grade."""
    docs = read_table(spark, root, "documents")
    return quality.select_good(docs, read_table(spark, root, "labels")).select("doc_id", "expected_grade", "p_top")


def documents_without_personal_data(spark: SparkSession, root: str, key: str = "change me") -> DataFrame:
    """Documents with made-up values in place of personal data; real use sets a secret ``key``."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents"), key).select("doc_id", "text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document its fingerprint and the smallest document that links of close fingerprints reach."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents less the lines that they share with earlier ones."""
    return line_alignment.drop_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "text")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents less the passages that earlier ones have, and which those are."""
    found = chunk_dedup.drop_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "text", "n_repeated", "repeats_of")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of its tokens and digests of the ids and of the text that they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = byte_pair.decode(byte_pair.encode(docs).select("doc_id", "ids"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_code_errors(spark: SparkSession, root: str) -> DataFrame:
    """A code of four bytes for every vector, what it loses, and a digest of the codebooks."""
    found = vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
    books = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return vector_codes.label_errors(found.rows).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books).alias("codebooks_sha256")
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    mixed = source_mix.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its longest run of repeated words, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
