"""Exact money arithmetic on decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, scale: int = 2, precision: int = 10) -> Column:
    """``total / count`` rounded once to ``scale`` places, halves away from zero.

    ``total`` is an exact decimal sum with at most ``scale`` places and ``count``
    an integer. Decimal division in Spark keeps as few as six places when the
    sum is wide, and ``avg`` rounds to six places too, so rounding that result
    again can be off by a unit (1.00499975 -> 1.005000 -> 1.01). Instead the
    sum is taken in integer units c = total * 10**scale and the mean is
    (2|c| + n) div 2n with the sign of c restored: integer arithmetic, one
    rounding. NULL when the count is zero or the total is NULL.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("bigint")
    twice = (F.abs(units) * F.lit(2) + n).cast("decimal(38,0)")
    divisor = (n * F.lit(2)).cast("decimal(38,0)")
    # (twice - twice mod divisor) is a multiple of divisor, so this division is exact
    quotient = ((twice - twice % divisor) / divisor).cast("decimal(38,0)")
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    step = F.lit(Decimal(1).scaleb(-scale))
    return F.when(n > 0, (signed.cast("decimal(38,0)") * step).cast(f"decimal({precision},{scale})"))
