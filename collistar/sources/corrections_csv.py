"""Correction tables as CSV files for human review.

Labels are join keys, so a write followed by a read must return every value
byte for byte: surrounding spaces, quotes, commas, backslashes, newlines,
control characters and spellings such as ``N/A``, ``NA`` and ``000``. Quotes
are doubled, values holding a quote, separator or line break are quoted, no
white space is trimmed, a null is an empty field and an empty string is ``""``,
so nulls and empty strings read back apart. Readers for review may fold an
empty ``corrected`` value into null, since both mean "keep the original".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collistar import spec
from collistar.operators.keys import consecutive_keys

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# On reading, only an unquoted empty field is null: the null marker is set to a
# text no label holds, so a quoted "" stays an empty string.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true", "mode": "FAILFAST"}


def review_order() -> list[Column]:
    """Lower-cased original, then original by code points, then line number; nulls last."""
    return [F.lower("original").asc_nulls_last(), F.col("original").asc_nulls_last(), F.col("line_no").asc_nulls_last()]


def write_corrections_csv(table: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write one correction table (``line_no, original, corrected``) as one CSV file.

    The sort is distributed; only the final, already ordered file is written by
    one task, since a reviewer reads one file.
    """
    order = order if order is not None else review_order()
    (
        table.orderBy(*order)
        .select("original", "corrected")
        .coalesce(1)
        .write.options(**CSV_OPTIONS)
        .csv(path)
    )


def read_corrections_csv(spark: SparkSession, path: str, blank_as_null: bool = True) -> DataFrame:
    """Read a correction CSV: ``line_no`` (position from 1), ``original``, ``corrected``.

    With ``blank_as_null`` an empty ``corrected`` reads as null; otherwise every
    value reads back exactly as written.
    """
    rows = (
        spark.read.options(**READ_OPTIONS)
        .schema("original string, corrected string")
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.monotonically_increasing_id().alias("_pos"),
            "original",
            F.nullif(F.col("corrected"), F.lit("")).alias("corrected") if blank_as_null else F.col("corrected"),
        )
    )
    numbered = consecutive_keys(rows, ["_file", "_pos"], "line_no")
    return numbered.select("line_no", "original", "corrected")


def write_correction_tables(corrections: DataFrame, version_dir: str, order: list[Column] | None = None) -> dict[str, str]:
    """Write each slot group of long-form ``corrections`` to ``version_dir/<group>``."""
    paths = {}
    for g in sorted(spec.GROUPS):  # a group without lines has a file too
        paths[g] = f"{version_dir.rstrip('/')}/{g}"
        write_corrections_csv(corrections.where(F.col("slot_group") == g), paths[g], order)
    return paths


def read_correction_tables(spark: SparkSession, paths: dict[str, str], blank_as_null: bool = True) -> DataFrame:
    """Read the files of :func:`write_correction_tables` back into long form."""
    parts = [
        read_corrections_csv(spark, p, blank_as_null).select(F.lit(g).alias("slot_group"), "*")
        for g, p in sorted(paths.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
