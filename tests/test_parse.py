"""Parsing rules against a plain-Python statement of the same rules."""

import math
import re

import pytest

from collistar.functions import (
    clean_text,
    half_up_percent,
    parse_bool,
    parse_clock_time,
    parse_date_prefix,
    parse_double,
    parse_int,
)

WHITE = "\t\n\x0b\x0c\r \x85\xa0                　"

TEXTS = [
    None, "", "   ", "\t Bus \t", "\xa0Sedan　", "a  b", "BELL\x07", "�", "ＴＡＸＩ", " N/A ",
    "07123", "+5", "-0", "1.5", "n/a", "5512-3", "99999999999", " 42 ", "1e3", ".5", "5.", "NaN", "-inf",
    "Infinity", "+nan", "0.0", "0", "1_000", "1.5d", "45.1234565", "​7",
]


def py_strip(s):
    return None if s is None else s.strip(WHITE)


def py_int(s, default):
    t = py_strip(s)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return default
    v = int(t)
    return v if -(2**31) <= v < 2**31 else default


def py_double(s, default):
    t = py_strip(s)
    if t is None:
        return default
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or re.fullmatch(
        r"(?i)[+-]?(nan|inf|infinity)", t
    ):
        return float(t)
    return default


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")


def test_clean_text_strips_unicode_white_space(texts):
    got = dict(texts.select("i", clean_text("t").alias("v")).collect())
    for i, t in enumerate(TEXTS):
        assert got[i] == (py_strip(t) if t is not None else "")


def test_clean_text_can_keep_nulls(texts):
    got = dict(texts.select("i", clean_text("t", None).alias("v")).collect())
    assert got[0] is None


def test_parse_int_matches_rule(texts):
    got = dict(texts.select("i", parse_int("t", -1).alias("v")).collect())
    for i, t in enumerate(TEXTS):
        assert got[i] == py_int(t, -1), t


def test_parse_double_matches_rule(texts):
    got = dict(texts.select("i", parse_double("t").alias("v")).collect())
    for i, t in enumerate(TEXTS):
        want = py_double(t, 0.0)
        if isinstance(want, float) and math.isnan(want):
            assert math.isnan(got[i]), t
        else:
            assert got[i] == want, t


def test_date_prefix_and_clock_time(spark):
    rows = [
        ("2019-02-28T00:00:00.000", "7:05"),
        ("2019-02-30T00:00:00.000", "24:00"),
        ("", "23:59"),
        (None, None),
        ("2020-2-03", " 9:7 "),
        ("2020-12-01", " 09:07 "),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(parse_date_prefix("d").cast("string"), parse_clock_time("t")).collect()
    assert [tuple(r) for r in got] == [
        ("2019-02-28", "07:05:00"),
        (None, None),
        (None, "23:59:00"),
        (None, None),
        (None, None),
        ("2020-12-01", "09:07:00"),
    ]


def test_parse_bool(spark):
    words = ["true", " TRUE ", "ja", "n/a", "", None, "Y", "0", "f"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(parse_bool("w")).collect()]
    assert got == [True, True, None, None, None, None, True, False, False]


def test_half_up_percent_is_exact(spark):
    cases = [(1, 8), (1, 3), (2, 3), (1, 200), (1, 400), (3, 800), (7, 7), (0, 5)]
    df = spark.createDataFrame(cases, "n bigint, t bigint")
    got = [str(r[0]) for r in df.select(half_up_percent("n", "t")).collect()]
    from decimal import ROUND_HALF_UP, Decimal

    want = [str((Decimal(100 * n) / Decimal(t)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for n, t in cases]
    assert got == want
    assert df.select(half_up_percent("n", "t").alias("p")).schema["p"].dataType.simpleString() == "decimal(5,2)"
