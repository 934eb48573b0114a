"""Exact percentage arithmetic.

Percentages are computed in integer hundredths so that halves round away
from zero exactly; doubles would turn 23/160 = 14.375 into 14.37.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.rules import ColumnLike, col


def percent(num: ColumnLike, den: ColumnLike) -> Column:
    """``100 * num / den`` rounded to two decimals, halves away from zero.

    NULL when ``den`` is 0 or NULL. Works on whole numbers (counts).
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    # hundredths = floor((20000|n| + |d|) / (2|d|)), in whole numbers: the
    # dividend is first made an exact multiple of the divisor, so the one
    # floating division lands on an integer and rounding recovers it exactly.
    dividend = F.abs(n) * 20000 + F.abs(d)
    divisor = F.abs(d) * 2
    hundredths = F.round((dividend - F.pmod(dividend, divisor)) / divisor).cast("long")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return F.when(d != 0, signed.cast("double") / 100.0)


def growth_percent(current: ColumnLike, previous: ColumnLike) -> Column:
    """Change against the same period a year earlier, as used by the trend
    reports: both positive gives the rounded percentage, only ``current``
    gives NULL (no base), only ``previous`` gives -100, neither gives 0."""
    cur = col(current)
    prev = col(previous)
    return (
        F.when((cur > 0) & (prev > 0), percent(cur - prev, prev))
        .when(cur > 0, F.lit(None).cast("double"))
        .when(prev > 0, F.lit(-100.0))
        .otherwise(F.lit(0.0))
    )


def share_percent(part: ColumnLike, whole: ColumnLike) -> Column:
    """Share of a total, 0 when the total is 0."""
    return F.when(col(whole) > 0, percent(part, whole)).otherwise(F.lit(0.0))
