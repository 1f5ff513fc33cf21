"""Exact decimal money expressions: sums, half-up averages and conditional counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import SUM_TYPE


def money_sum(col: str | Column) -> Column:
    """Sum of a two-place amount as decimal(20,2); null when every input is null."""
    return F.sum(F.col(col) if isinstance(col, str) else col).cast(SUM_TYPE)


def exact_mean(total: Column, n: Column, scale: int = 2, precision: int = 10) -> Column:
    """``total / n`` for a two-place decimal total, rounded half away from zero to ``scale`` places.

    Decimal division in Spark caps the quotient's scale (at six places for wide operands), so the
    quotient is built from integer cents instead: whole cents by integer division, then the
    remainder scaled and rounded once. Exact for any scale >= 2; null when ``n`` is 0 or null.
    """
    cents = F.abs(total * 100).cast("decimal(38,0)")
    count = F.when(n > 0, n).cast("decimal(38,0)")
    whole_cents = F.call_function("div", cents, count)
    rest = cents - whole_cents.cast("decimal(38,0)") * count
    frac = F.call_function("div", rest * F.lit(2 * 10 ** (scale - 2)) + count, count * 2)
    value = (whole_cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))
             + frac.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale)))
    signed = F.when(total < 0, -value).otherwise(value)
    return signed.cast(f"decimal({precision},{scale})")


def half_up_mean(col: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Aggregate: sum(x) / count(non-null x), rounded half away from zero to ``scale`` places.

    Spark's ``avg`` keeps a fixed intermediate scale and can flip a cent; this does not.
    Null when no value is present.
    """
    c = F.col(col) if isinstance(col, str) else col
    return exact_mean(F.sum(c), F.count(c), scale, precision)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; a null condition counts as false, and empty input gives 0."""
    return F.count_if(F.coalesce(cond, F.lit(False)))



def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when the denominator is null or zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
