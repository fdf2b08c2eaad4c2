"""DuckDB expression text for the parsing rules of :mod:`collistar.functions.parse`.

Used only to write reference SQL that states what queries return; the rules are
the same ones the Spark expressions implement, restated in DuckDB's dialect.
"""

from __future__ import annotations

# Characters with the Unicode White_Space property.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def clean(x: str, default: str = "''") -> str:
    return f"coalesce({strip(x)}, {default})"


def parse_integral(x: str, sql_type: str, default: str | None) -> str:
    s = strip(x)
    value = f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {sql_type}) END)"
    return value if default is None else f"coalesce({value}, {default})"


def parse_int(x: str, default: str | None = "0") -> str:
    return parse_integral(x, "INTEGER", default)


def parse_long(x: str) -> str:
    return parse_integral(x, "BIGINT", None)


def parse_double(x: str, default: str | None = "0.0") -> str:
    s = strip(x)
    value = (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?nan') THEN 'nan'::DOUBLE "
        f"WHEN regexp_full_match(lower({s}), '\\+?inf(inity)?') THEN 'inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({s}), '-inf(inity)?') THEN '-inf'::DOUBLE END)"
    )
    return value if default is None else f"coalesce({value}, {default})"


def parse_date_prefix(x: str) -> str:
    p = f"substr({x}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({p}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({p} AS DATE) END)"


def parse_clock_time(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '([01]?[0-9]|2[0-3]):([0-5][0-9])') "
        f"THEN lpad(split_part({s}, ':', 1), 2, '0') || ':' || split_part({s}, ':', 2) || ':00' END)"
    )
