"""Correction tables: first line wins, no chaining, merges, CSV round trips."""

import tempfile

from collistar.operators import corrections as C
from collistar.sources.corrections_csv import read_corrections_csv, write_corrections_csv

ODD = [
    "Sedan", "sedan", " Sedan ", "A,n", 'say "hi"', "back\\slash", "two\nlines", "bell\x07", "�",
    "N/A", "NA", "000", "ＴＡＸＩ", "Driver's Van", "tab\there", "", "cr\rhere", "crlf\r\n", " ",
]


def long_form(spark, rows):
    return spark.createDataFrame(rows, "slot_group string, line_no bigint, original string, corrected string")


def test_first_line_wins_and_no_chain(spark):
    table = long_form(
        spark,
        [
            ("vehicle", 1, "A", "B"),
            ("vehicle", 2, "B", "C"),
            ("vehicle", 3, "D", None),
            ("vehicle", 4, "D", "E"),
            ("vehicle", 5, "F", ""),
            ("vehicle", 6, "G", "Bus "),
        ],
    )
    labels = {r["original"]: r["label"] for r in C.apply_corrections(table).collect()}
    assert labels == {"A": "B", "B": "C", "D": "D", "F": "F", "G": "Bus "}
    chain = [(r["original"], r["corrected"], r["next_corrected"]) for r in C.correction_chain_report(table).collect()]
    assert chain == [("A", "B", "C")]
    dim = {r["label"]: r["label_id"] for r in C.label_dimension(table).collect()}
    assert dim == {"B": 1, "C": 2, "D": 3, "E": 4, "F": 5, "Bus ": 6}


def test_merge_keeps_lines_and_numbers_new_ones(spark):
    table = long_form(spark, [("factor", 3, "b", None), ("factor", 7, "b", "B"), ("factor", 9, "Zed", None)])
    vocab = spark.createDataFrame([("factor", v) for v in ["b", "a", "C", "c", "Zed"]], "slot_group string, value string")
    merged = sorted((r["line_no"], r["original"], r["corrected"]) for r in C.corrections_merge(table, vocab).collect())
    assert merged == [(3, "b", None), (7, "b", "B"), (9, "Zed", None), (10, "a", None), (11, "C", None), (12, "c", None)]
    refreshed = [(r["line_no"], r["original"], r["corrected"]) for r in C.refresh_corrections(table, vocab).orderBy("line_no").collect()]
    assert refreshed == [(1, "a", None), (2, "b", None), (3, "b", "B"), (4, "C", None), (5, "c", None), (6, "Zed", None)]


def test_dimension_upsert_appends_only(spark):
    dim = spark.createDataFrame([("vehicle", 5, "Sedan"), ("vehicle", 9, "Bus")], "slot_group string, label_id bigint, label string")
    table = long_form(spark, [("vehicle", 1, "sedan", "Sedan"), ("vehicle", 2, "Taxi", None), ("vehicle", 3, "Cab", "Taxi"), ("vehicle", 4, "Van", None)])
    got = sorted((r["label_id"], r["label"]) for r in C.dimension_upsert(dim, table).collect())
    assert got == [(5, "Sedan"), (9, "Bus"), (10, "Taxi"), (11, "Van")]
    empty = dim.limit(0)
    got = sorted((r["label_id"], r["label"]) for r in C.dimension_upsert(empty, table).collect())
    assert got == [(0, "Sedan"), (1, "Taxi"), (2, "Van")]


def test_csv_round_trip_keeps_every_value(spark):
    rows = [(i + 1, v, [None, "", v + " "][i % 3]) for i, v in enumerate(ODD)]
    table = spark.createDataFrame(rows, "line_no bigint, original string, corrected string")
    path = tempfile.mkdtemp(prefix="corrections-") + "/table"
    from pyspark.sql import functions as F

    write_corrections_csv(table, path, order=[F.col("line_no")])
    exact = read_corrections_csv(spark, path, blank_as_null=False).orderBy("line_no").collect()
    assert [(r["line_no"], r["original"], r["corrected"]) for r in exact] == rows
    folded = read_corrections_csv(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["original"], r["corrected"]) for r in folded] == [(n, o, c or None) for n, o, c in rows]
