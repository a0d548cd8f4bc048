"""Date expressions of the registry: lenient reading, week numbers and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text: four digits, hyphen, one or two digits, hyphen, one or two digits.
DATE_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(text: Column | str) -> Column:
    """Read a date text, accepting an unpadded month or day; anything else gives NULL.

    Leading and trailing spaces are removed first.  The text must name a real day, so
    ``2017-02-30`` gives NULL rather than an error.  Behind the pattern guard, Spark's
    own string-to-date cast does the reading: it accepts one-digit months and days and
    is much cheaper than a pattern-based parser.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("date"))


def is_readable_date(text: Column | str) -> Column:
    """True when the text reads as a date, False when it does not, NULL for NULL."""
    c = _col(text)
    return F.when(c.isNotNull(), lenient_date(c).isNotNull())


def sunday_week(d: Column | str) -> Column:
    """Week number 0..53 where week 1 starts on the year's first Sunday."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def add_weeks(d: Column | str, n: int | Column) -> Column:
    """The date ``n`` weeks after ``d``."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.date_add(_col(d), n * 7)


def written_order_pass(start: Column | str, end: Column | str) -> Column:
    """The registry's written start-before-end rule, which compares day of month and year.

    It passes when the end's day of month is larger within the same year, or the end's
    year is larger; the month is ignored.
    """
    s, e = _col(start), _col(end)
    return ((F.dayofmonth(e) > F.dayofmonth(s)) & (F.year(e) == F.year(s))) | (F.year(e) > F.year(s))


def clamp_end_date(start: Column | str, end: Column | str, weeks: int = 5) -> Column:
    """End date after the insert repair: more than ``weeks`` week numbers after the
    start moves the end to start + 7 * weeks days.  A NULL end stays NULL."""
    s, e = _col(start), _col(end)
    return F.when(
        e.isNotNull() & ((sunday_week(e) - sunday_week(s)) > weeks), add_weeks(s, weeks)
    ).otherwise(e)


def is_clamped(start: Column | str, end: Column | str, weeks: int = 5) -> Column:
    s, e = _col(start), _col(end)
    return F.coalesce(e.isNotNull() & ((sunday_week(e) - sunday_week(s)) > weeks), F.lit(False))
