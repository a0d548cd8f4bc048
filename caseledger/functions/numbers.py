"""Exact numeric expressions: percent labels, shares and salary scaling.

All of them stay in decimals and round once, halves away from zero, so that values such
as 57 of 200 or 12005 raised by 10 percent come out as whole numbers without the drift a
double would introduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_percent(total: Column | str, n: Column | str) -> Column:
    """100 * total / n rounded to a whole number, halves away from zero; NULL when n is 0."""
    t, c = _col(total), _col(n)
    exact = (t.cast("decimal(20,0)") * F.lit(100)) / c.cast("decimal(20,0)")
    return F.when(c != 0, F.round(exact, 0).cast("decimal(20,0)"))


def concat_label(value: Column, suffix: str = " %") -> Column:
    """``value`` as text followed by ``suffix``; NULL when value is NULL."""
    return F.concat(value.cast("string"), F.lit(suffix))


def percent_label(total: Column | str, n: Column | str) -> Column:
    """Whole-percent label such as ``'29 %'``; NULL when there is nothing to average."""
    return concat_label(whole_percent(total, n))


def share_two_places(part: Column | str, whole: Column | str) -> Column:
    """part / whole as decimal(3,2), halves up; NULL when whole is 0."""
    p, w = _col(part), _col(whole)
    exact = p.cast("decimal(20,0)") / w.cast("decimal(20,0)")
    return F.when(w != 0, F.round(exact, 2).cast("decimal(3,2)"))


def scale_to_int(value: Column | str, pct: Column | float | int) -> Column:
    """value * (100 + pct) / 100 rounded to a whole number, halves away from zero."""
    v = _col(value)
    p = pct if isinstance(pct, Column) else F.lit(pct)
    exact = v.cast("decimal(20,0)") * (F.lit(100).cast("decimal(20,6)") + p.cast("decimal(20,6)")) / F.lit(100)
    return F.round(exact, 0).cast("int")


def in_int_range(c: Column | str, lo: int, hi: int) -> Column:
    """NULL-tolerant range test used by type checks: True when lo <= c <= hi."""
    c = _col(c)
    return c.between(lo, hi)


TINYINT = (-128, 127)
SMALLINT = (-32768, 32767)
