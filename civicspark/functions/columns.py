"""Small column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ward_from_text(col: Column | str, pattern: str | None = None) -> Column:
    """Numeric ward from padded ward text: its first character when a digit.

    '3 ' and '3  ' both give 3.0; 'CAM', 'UNK', '' , ' 3' and NULL give NULL.
    Where wards have more digits, ``pattern`` names them by its first group:
    ``^ *([0-9]+) *$`` reads '10 ' as 10.0.  Text that it doesn't match gives NULL.
    """
    if pattern is not None:
        return F.regexp_extract(_c(col), pattern, 1).try_cast("double")
    first = F.substring(_c(col), 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or either side is NULL (never an error)."""
    d = _c(den)
    return F.try_divide(_c(num), F.when(d != 0, d))


def score_label(score: Column | str) -> Column:
    """Class index 0..4 for scores 1..5."""
    return (_c(score) - 1).cast("int")


def is_whole_in(col: Column | str, lo: int, hi: int) -> Column:
    """True when the value is a whole number within [lo, hi]."""
    c = _c(col)
    return (c >= lo) & (c <= hi) & (c == F.floor(c))


def round_half_even(col: Column | str, places: int) -> Column:
    return F.bround(_c(col), places)


def option_text(col: Column | str) -> Column:
    """Text form of a filter option; doubles read like 8.0, as Spark casts them."""
    return _c(col).cast("string")
