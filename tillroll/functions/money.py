"""Exact money arithmetic.

Amounts are decimal(10,2); sums stay exact decimals.  Means are computed from
an exact sum and a count with integer arithmetic and rounded once, half away
from zero, so no intermediate rounding can move a result across a half cent,
however large the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_mean(total: Column, n: Column, scale: int = 2) -> Column:
    """``round(total / n, scale)`` half-up, exactly; NULL when ``n`` is 0 or NULL.

    ``total`` is an exact sum with at most ``scale`` fractional digits (a money
    sum or an integer sum).  The result is decimal(20, scale).
    """
    factor = 10**scale
    units = (total * F.lit(factor)).cast("decimal(38,0)")
    n = n.cast("bigint")
    q = F.call_function("div", F.abs(units) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(20,{scale})"))


def exact_sum(c: Column) -> Column:
    """Sum of a money column as decimal(20,2); NULLs ignored, NULL when all NULL."""
    return F.sum(c).cast("decimal(20,2)")
