"""Text expressions: widths, the code-name pattern and case-insensitive folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A code name: one capital ASCII letter and two digits, nothing before or after.
CODE_NAME_PATTERN = r"\A[A-Z][0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def too_wide(c: Column | str, width: int) -> Column:
    """True when the text has more than ``width`` characters (code points)."""
    return F.char_length(_col(c)) > width


def code_name_ok(c: Column | str) -> Column:
    return _col(c).rlike(CODE_NAME_PATTERN)


def fold_case_rtrim(c: Column | str) -> Column:
    """Trailing spaces removed and every letter in lower case; accents still count."""
    return F.lower(F.rtrim(_col(c)))


def count_lines(c: Column | str) -> Column:
    """Newline characters plus one; carriage returns are ordinary characters."""
    c = _col(c)
    return (F.char_length(c) - F.char_length(F.regexp_replace(c, "\n", "")) + 1).cast("int")


def collated(c: Column | str, collation: str = "UNICODE_CI_RTRIM") -> Column:
    """Opt-in collated comparison: equality ignores case and trailing spaces."""
    return F.collate(_col(c), collation)
