"""CSV files with line breaks in fields, cut anywhere between tasks."""

import csv
import io
import random
import tempfile
from collections import Counter

import pytest

from collistar.sources.typed_csv import read_text_csv

PIECES = ["a", "Ärger", " ", ",", ";", '"', "\n", "\r\n", "\n\n", "x,y", '""']


@pytest.mark.parametrize("cut, encoding", [(37, "UTF-8"), (400, "ISO-8859-1"), (1 << 20, "UTF-8"), (37, "UTF-16")])
def test_rows_do_not_depend_on_the_cuts(spark, cut, encoding):
    rng = random.Random(cut)
    rows = [["".join(rng.choices(PIECES, k=rng.randint(0, 5))) for _ in range(3)] for _ in range(400)]
    folder = tempfile.mkdtemp(prefix="csv-")
    for part, end in ((0, "\n"), (1, "\r\n")):
        text = io.StringIO()
        csv.writer(text, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator=end).writerows([["p", "q\nr", "s"], *rows[part::2]])
        with open(f"{folder}/{part}.csv", "w", encoding=encoding, newline="") as f:
            f.write(text.getvalue())
    spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        got = Counter(map(tuple, read_text_csv(spark, folder, ["p", "q", "s"], ";", encoding).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == Counter(map(tuple, rows))
