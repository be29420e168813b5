"""Exactly rounded ratios of integers.

Means of integer measures and percentage shares are ratios ``a / b`` of two
integers.  Rounding a floating-point quotient can land on the wrong side of an
exact half (``201 / 200`` is stored just below 1.005), so the rounded value is
computed in integer arithmetic, half away from zero:

    q = (2 * |a| * 10^p + b) div (2 * b),   result = sign(a) * q / 10^p

``b = 0`` or a NULL operand gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as DOUBLE."""
    scale = 10**places
    a = num.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)")
    x = F.abs(a) * F.lit(2 * scale).cast("decimal(38,0)") + b
    y = b * F.lit(2).cast("decimal(38,0)")
    # x - x % y is an exact multiple of y, so the decimal quotient is an exact integer.
    q = ((x - x % y) / y).cast("decimal(38,0)")
    signed = F.when(a < 0, -q).otherwise(q)
    return F.when(b != 0, signed.cast("double") / F.lit(float(scale)))


def rounded_mean(values: Column, places: int) -> Column:
    """Mean of non-NULL integer values rounded half away from zero (aggregate)."""
    return rounded_ratio(F.sum(values), F.count(values), places)


def ratio_pct(part: Column, whole: Column, places: int | None = None) -> Column:
    """``100 * part / whole``; unrounded DOUBLE when ``places`` is None; NULL for 0."""
    if places is None:
        return F.when(whole != 0, (F.lit(100.0) * part.cast("double")) / whole.cast("double"))
    return rounded_ratio(part.cast("bigint") * 100, whole, places)
