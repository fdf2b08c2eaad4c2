"""Exact decimal arithmetic for shares of a total."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_percent(count, total) -> Column:
    """100 * count / total rounded half up to two decimals, as decimal(5,2).

    Integer arithmetic only: ``(20000 * n + total) div (2 * total)`` gives the
    hundredths, so the result never depends on floating-point rounding.
    """
    n = (F.col(count) if isinstance(count, str) else count).cast("bigint")
    t = (F.col(total) if isinstance(total, str) else total).cast("bigint")
    numerator = F.lit(20000) * n + t
    denominator = F.lit(2) * t
    hundredths = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
