"""Column-expression builders. Each returns a JVM-side Spark Column, so the
expressions stay inside whole-stage code generation."""

from collistar.functions.parse import (
    clean_text,
    parse_bool,
    parse_clock_time,
    parse_date_prefix,
    parse_double,
    parse_int,
    parse_iso_date,
    parse_long,
    strip_space,
)
from collistar.functions.numeric import half_up_percent

__all__ = [
    "clean_text",
    "half_up_percent",
    "parse_bool",
    "parse_clock_time",
    "parse_date_prefix",
    "parse_double",
    "parse_int",
    "parse_iso_date",
    "parse_long",
    "strip_space",
]
