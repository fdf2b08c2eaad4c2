"""Parsing and cleaning of feed text.

The feed sends every field as nullable text. These builders turn it into typed
values with explicit rules, so that a bad value becomes a default or null instead
of failing the job (ANSI mode makes a plain ``cast`` throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: U+0009-U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_TEXT = r"(?i)^[+-]?nan$"
POSITIVE_INF_TEXT = r"(?i)^\+?inf(inity)?$"
NEGATIVE_INF_TEXT = r"(?i)^-inf(inity)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_TEXT = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"

# Spellings accepted as booleans, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    A character-set trim, not a regular expression: it runs on every text field
    of every record, and the set trim is about twice as fast.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c, default: str | None = "") -> Column:
    """Strip surrounding white space and replace null with ``default``.

    ``default=None`` keeps nulls, as the legacy loader did.
    """
    stripped = strip_space(c)
    return stripped if default is None else F.coalesce(stripped, F.lit(default))


def _parse_integral(c, spark_type: str, default) -> Column:
    text = strip_space(c)
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(spark_type))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(spark_type))


def parse_int(c, default: int | None = 0) -> Column:
    """An optional sign and ASCII digits that fit 32 bits, else ``default``.

    '1.5', 'n/a', '5512-3' and blanks give the default; '07123' gives 7123.
    """
    return _parse_integral(c, "int", default)


def parse_long(c, default: int | None = None) -> Column:
    """Like :func:`parse_int` for 64-bit values; null by default."""
    return _parse_integral(c, "bigint", default)


def parse_double(c, default: float | None = 0.0) -> Column:
    """A decimal number (sign, point, exponent) or NaN/inf/infinity in any case.

    The result is the nearest double; anything else gives ``default``.
    """
    text = strip_space(c)
    value = (
        F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(POSITIVE_INF_TEXT), F.lit(float("inf")))
        .when(text.rlike(NEGATIVE_INF_TEXT), F.lit(float("-inf")))
    )
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("double"))


def parse_iso_date(c) -> Column:
    """A date when the text is exactly a valid ``yyyy-MM-dd``, else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_date_prefix(c) -> Column:
    """The date in the first ten characters when they form a valid ``yyyy-MM-dd``."""
    return parse_iso_date(F.substring(_col(c), 1, 10))


def parse_clock_time(c) -> Column:
    """``HH:mm:00`` when the trimmed text is ``H:mm`` or ``HH:mm`` (hour 0-23)."""
    text = strip_space(c)
    hour = F.regexp_extract(text, CLOCK_TEXT, 1)
    minute = F.regexp_extract(text, CLOCK_TEXT, 2)
    return F.when(
        text.rlike(CLOCK_TEXT),
        F.concat(F.lpad(hour, 2, "0"), F.lit(":"), minute, F.lit(":00")),
    )


def parse_bool(c) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any case, else null."""
    word = F.lower(strip_space(c))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(
        word.isin(FALSE_WORDS), F.lit(False)
    )
