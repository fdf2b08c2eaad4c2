"""Typed loads of delimited text files, such as the regional unemployment counts.

The file is read with every column as text (header, delimiter and encoding are
options, since sources differ), then typed with explicit rules, and rows get a
serial id in a stated order so that reloads give the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collistar.functions import parse_bool, parse_int, parse_iso_date
from collistar.operators.keys import consecutive_keys

UNEMPLOYMENT_COLUMNS = [
    "month",
    "rgs_code",
    "rgs_name",
    "gender",
    "age_group",
    "nationality",
    "employment_promise",
    "health_restrictions",
    "stock_at_date",
    "entry_in_month",
    "exit_in_month",
]


# Encodings whose line ends and quotes aren't single bytes; such a file is read by one task.
WIDE_ENCODINGS = ("UTF-16", "UTF-32")


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    delimiter: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
) -> DataFrame:
    """Read a CSV with every column as nullable text; a quoted empty field stays ''.

    Fields may hold line breaks, and a large file is still read by many tasks.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    options = {
        "sep": delimiter,
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\0",  # what an unquoted empty field is read as, apart from a quoted one
        "emptyValue": "",
        "mode": "FAILFAST",
    }
    if encoding.upper().startswith(WIDE_ENCODINGS):
        return spark.read.schema(schema).options(header=str(header).lower(), encoding=encoding, **options).csv(path)
    return csv_records(spark, path, header, encoding).select(F.from_csv("record", schema, options).alias("r")).select("r.*")


def csv_records(spark: SparkSession, path: str, header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """The records (``record``) of CSV files whose quoted fields may hold line breaks.

    A line belongs to the record before it if an odd number of quotes comes earlier
    in its file. So each block of a file counts its own quotes, one row per block
    is summed up in order, and then every block knows how it begins. Only records of
    several lines are put together in a second shuffle.
    """
    at = F.col("_metadata")
    text = spark.read.text(path, lineSep="\n").select(F.decode(F.col("value").cast("binary"), encoding).alias("value"), "_metadata")
    lines = text.select(
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.col("value").endswith("\r").alias("cr"),
        at["file_path"].alias("file"),
        at["file_block_start"].alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    in_block = Window.partitionBy("file", "block").orderBy("pos")
    earlier_lines = in_block.rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("_quotes"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("_quotes").over(earlier_blocks), F.lit(0)).alias("_before"))
    before = F.col("_before") + F.coalesce(F.sum("quotes").over(earlier_lines), F.lit(0))
    lines = lines.join(blocks, ["file", "block"]).withColumn("before", before).withColumn("first", F.row_number().over(in_block) == 1)
    inside, goes_on = F.col("before") % 2 == 1, (F.col("before") + F.col("quotes")) % 2 == 1
    is_header = F.lit(header) & (F.col("block") == 0) & F.col("first")
    alone = lines.where(~inside & ~goes_on & ~is_header & (F.col("line") != "")).select(F.col("line").alias("record"))

    start = F.when(~inside, F.struct("block", "pos", is_header.alias("header")))
    parts = lines.where(inside | goes_on).withColumn("start", F.last(start, ignorenulls=True).over(in_block))
    last_starts = parts.groupBy("file", "block").agg(F.max("start").alias("_last"))
    last_starts = last_starts.withColumn("_last", F.last("_last", ignorenulls=True).over(earlier_blocks))
    parts = parts.join(last_starts, ["file", "block"]).withColumn("start", F.coalesce("start", "_last"))
    line = F.struct("block", "pos", "line", "cr")
    joined = parts.groupBy("file", "start").agg(F.sort_array(F.collect_list(line)).alias("lines")).where(~F.col("start.header"))
    whole = F.transform("lines", lambda x, i: F.when(x["cr"] & (i < F.size("lines") - 1), F.concat(x["line"], F.lit("\r"))).otherwise(x["line"]))
    return alone.unionByName(joined.select(F.array_join(whole, "\n").alias("record")))


def type_unemployment(rows: DataFrame) -> DataFrame:
    """Typed unemployment rows with a serial ``id``.

    month: a date for ``yyyy-MM-dd`` text, else null. The two flags accept
    true/t/yes/y/1 and false/f/no/n/0 in any case. Counts: optional sign and
    digits, else null. ``id`` numbers rows from 1 by the eleven raw columns in
    table order, nulls first.
    """
    order = [F.col(c).asc_nulls_first() for c in UNEMPLOYMENT_COLUMNS]
    numbered = consecutive_keys(rows, order, "id")
    return numbered.select("id", *_typed_columns())


def _typed_columns() -> list[Column]:
    return [
        parse_iso_date("month").alias("month"),
        *[F.col(c) for c in ("rgs_code", "rgs_name", "gender", "age_group", "nationality")],
        parse_bool("employment_promise").alias("employment_promise"),
        parse_bool("health_restrictions").alias("health_restrictions"),
        *[parse_int(c, None).alias(c) for c in ("stock_at_date", "entry_in_month", "exit_in_month")],
    ]


def unemployment_by_region(rows: DataFrame) -> DataFrame:
    """Registered unemployed, entries and exits per month and regional office.

    ``rows`` are the untyped lines; repeated lines count once, lines without a
    valid month not at all. A sum without any count is null. ``stock_change`` is
    the change of ``stock`` over twelve months, null where either is missing.
    """
    typed = rows.select(*UNEMPLOYMENT_COLUMNS).distinct().select(*_typed_columns()).where(F.col("month").isNotNull())
    months = typed.groupBy(F.trunc("month", "month").alias("month"), "rgs_code").agg(
        F.sum("stock_at_date").alias("stock"),
        F.sum("entry_in_month").alias("entries"),
        F.sum("exit_in_month").alias("exits"),
    )
    year_before = Window.partitionBy("rgs_code").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return months.withColumn("stock_change", F.col("stock") - F.max("stock").over(year_before))


def load_unemployment_csv(
    spark: SparkSession, path: str, target: str, delimiter: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Read the CSV at ``path`` as text, type it and write the table at ``target``."""
    from collistar.sources.tables import write_table

    typed = type_unemployment(read_text_csv(spark, path, UNEMPLOYMENT_COLUMNS, delimiter, encoding))
    return write_table(typed, target)


def write_text_csv(df: DataFrame, path: str, delimiter: str = ",", encoding: str = "UTF-8") -> None:
    """Write text columns as a CSV whose nulls and empty strings read back apart."""
    (
        df.write.option("header", "true")
        .option("sep", delimiter)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
