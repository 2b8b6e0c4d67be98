"""Exact rounding of ratios and means.

Rates are reported as decimals rounded half-up; computing them through doubles or a
rounded decimal quotient can land on the wrong side of a half, so these helpers work in
64-bit integers and only divide by a power of ten at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def trunc_div(num: Column | str, den: Column | str) -> Column:
    """Integer quotient truncated toward zero; null when the denominator is 0 or null."""
    n, d = _col(num).cast("long"), _col(den).cast("long")
    return F.when(d != 0, F.call_function("div", n, d))


def ratio_half_up(num: Column | str | int, den: Column | str | int, scale: int, precision: int = 38) -> Column:
    """``num / den`` for integers, rounded half away from zero to ``scale`` decimals.

    Null when ``den`` is 0 or null, or when the ratio exceeds the type. Result type is ``decimal(precision, scale)``.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    factor = 10**scale
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * F.lit(2 * factor) + ad, ad * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")
    return F.when(d != 0, value.try_cast(f"decimal({precision},{scale})"))


def pct_half_up(part: Column | str | int, whole: Column | str | int, scale: int = 2, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half-up; null when ``whole`` is 0."""
    return ratio_half_up(_col(part).cast("long") * F.lit(100), whole, scale, precision)


def mean_half_up(total: Column | str, count: Column | str, scale: int, precision: int = 38) -> Column:
    """Mean from an integer total and a count, rounded half-up to ``scale`` decimals."""
    return ratio_half_up(total, count, scale, precision)
