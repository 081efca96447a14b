"""Parse mixed-format local date-time text into wall-clock timestamps.

Crash feeds mix several layouts.  Each accepted layout is matched by a
regular expression and its fields are assembled with
``try_make_timestamp_ntz``, so parsing stays inside whole-stage codegen, the
wall-clock reading never passes through a session time zone, and impossible
dates (month 00, 30 February, hour 13 PM) give NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, tried in this order:
#   ISO date-time, space or T separator, optional seconds, optional trailing
#   UTC offset that is ignored (never applied):  2019-07-04 12:00[:00][-05:00]
#   ISO date alone, read as midnight:             2019-07-04
#   M/d/yyyy H:mm:                                7/4/2019 12:00
#   MM/dd/yyyy hh:mm:ss AM|PM:                    07/04/2019 12:00:00 PM
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2})(?::(\d{2}))?(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
US_24H = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
US_12H = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AP]M)$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def _seconds(text: Column, pattern: str, idx: int) -> Column:
    return F.coalesce(_part(text, pattern, idx), F.lit(0)).cast("decimal(16,6)")


def _made(text: Column, pattern: str, date: tuple[int, int, int], hour: Column | int, minute: int | None = None,
          second: int | None = None) -> Column:
    """The timestamp whose parts are the given groups of the pattern."""
    year, month, day = (_part(text, pattern, k) for k in date)
    return F.try_make_timestamp_ntz(
        year, month, day, _part(text, pattern, hour) if isinstance(hour, int) else hour,
        F.lit(0) if minute is None else _part(text, pattern, minute),
        F.lit(0).cast("decimal(16,6)") if second is None else _seconds(text, pattern, second))


def _us_12h(text: Column) -> Column:
    hour = _part(text, US_12H, 4)
    afternoon = F.regexp_extract(text, US_12H, 7) == F.lit("PM")
    return _made(text, US_12H, (3, 1, 2), F.when(hour.between(1, 12), hour % 12 + F.when(afternoon, 12).otherwise(0)), 5, 6)


#: Pattern and reading of each layout, in the order in which they are tried.
LAYOUTS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "iso_datetime": (ISO_DATETIME, lambda text: _made(text, ISO_DATETIME, (1, 2, 3), 4, 5, 6)),
    "iso_date": (ISO_DATE, lambda text: _made(text, ISO_DATE, (1, 2, 3), F.lit(0))),
    "us_24h": (US_24H, lambda text: _made(text, US_24H, (3, 1, 2), 4, 5)),
    "us_12h": (US_12H, _us_12h),
}


def parse_local_datetime(col: Column | str, layouts: Sequence[str] = tuple(LAYOUTS), strict: bool = False) -> Column:
    """TIMESTAMP_NTZ for the first of the ``layouts`` that matches, else NULL.

    With ``strict``, text that gives no timestamp raises an error; NULL stays NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    readings = [(text.rlike(LAYOUTS[name][0]), LAYOUTS[name][1](text)) for name in layouts]
    parsed = F.when(*readings[0])
    for reading in readings[1:]:
        parsed = parsed.when(*reading)
    if not strict:
        return parsed
    unread = F.raise_error(F.concat(F.lit("no date and time: "), text)).cast("timestamp_ntz")
    return F.when(text.isNotNull(), F.coalesce(parsed, unread))


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("bigint")
