"""Exact decimal arithmetic for means and shares of integer amounts.

Means are reported to four decimals with halves rounded up (away from zero),
computed from an integer sum and count so that no intermediate rounding can
move a value across a half.  Whole-number reports round that four-decimal
value again, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def exact_ratio(num: str | Column, den: str | Column | int, scale: int = 4,
                out_type: str = "decimal(23,4)") -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero.

    ``num`` is an integral sum, ``den`` a positive count.  Integer division of
    ``2*|num|*10^scale + den`` by ``2*den`` gives the rounded magnitude exactly.
    NULL when ``num`` is NULL or ``den`` is zero.
    """
    n = _c(num).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    unit = 10 ** scale
    mag = F.when(d > 0, F.call_function("div", F.abs(n) * F.lit(2 * unit) + d, d * F.lit(2)))
    signed = F.when(n < 0, -mag).otherwise(mag).cast("decimal(38,0)")
    return (signed / F.lit(unit)).cast(out_type)


def round_whole(x: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero, as bigint."""
    return F.round(x, 0).cast("bigint")


def sum_and_count(c: str) -> list[Column]:
    """Partial-aggregation-friendly pieces of an exact mean."""
    return [F.sum(F.col(c).cast("decimal(38,0)")).alias("_sum"), F.count(c).alias("_cnt")]


def mean4(c: str) -> Column:
    """Aggregate: exact mean of an integer column to four decimals."""
    return exact_ratio(F.sum(F.col(c).cast("decimal(38,0)")), F.count(c))
