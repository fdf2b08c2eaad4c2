"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder with the input tables. All but the last return the columns of the
documents table; the last adds the tokens and what they decode to. ``run`` writes what each stage keeps
as Parquet and gives the next one the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collistar.llm import byte_pair, decontamination, line_alignment, quality, simhash
from collistar.sources.raw import read_table
from collistar.sources.tables import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are toxic, poor or blank by what the rated ones show."""
    return quality.select_good(docs, read_table(spark, sf_dir, "labels")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out that earlier documents have, and documents that had nothing else."""
    found = line_alignment.drop_repeated_lines(docs)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text as ``ids``, their number as ``n_tokens`` and the text that they stand for as ``decoded``."""
    return byte_pair.decode(byte_pair.encode(docs).withColumn("n_tokens", F.size("ids").cast("long")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
