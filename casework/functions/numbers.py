"""Exact rounding on integer sums.

Averages and hour totals are rounded half away from zero from their integer
sum and count, so a value like 49.25 becomes 49.3 and nothing is rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers (``a div b``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def rounded_mean_1dp(total: Column, n: Column) -> Column:
    """``round(total / n, 1)`` half away from zero, exact for an integer total and n > 0."""
    mag = F.abs(total).cast("long")
    n = n.cast("long")
    tenths = int_div(mag * F.lit(20) + n, n * F.lit(2))
    signed = F.when(total < 0, -tenths).otherwise(tenths)
    return F.when(n > 0, signed.cast("double") / F.lit(10.0))


def minutes_to_hours_2dp(minutes: Column) -> Column:
    """``round(minutes / 60, 2)`` half away from zero, exact for integer minutes."""
    mag = F.abs(minutes).cast("long")
    hundredths = int_div(mag * F.lit(10) + F.lit(3), F.lit(6))
    signed = F.when(minutes < 0, -hundredths).otherwise(hundredths)
    return signed.cast("double") / F.lit(100.0)
