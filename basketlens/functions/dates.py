"""Date parsing, calendar arithmetic and labels.

All instants are reduced to UTC calendar values with integer arithmetic on
``unix_micros``, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date typed as month/day/year: one or two ASCII digits for month and day,
# four for the year, at the very start of the (trimmed) text.
MDY_PREFIX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_date(value: str | _dt.date) -> _dt.date:
    """Accept a ``date`` or ISO ``yyyy-MM-dd`` text and return a ``date``."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def parse_mdy_date(col: Column | str) -> Column:
    """Text to date: trimmed text must begin with a real ``M/D/YYYY`` date.

    Trailing text (a time, stray characters) is ignored; impossible dates such
    as ``2/30/2022``, other layouts, non-ASCII digits, empty text and nulls
    give null. Never raises, even under ANSI mode.
    """
    head = F.regexp_extract(F.trim(_c(col)), MDY_PREFIX, 0)
    return F.try_to_date(head, "M/d/yyyy")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp instant."""
    micros = F.unix_micros(_c(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp instant, as a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp instant."""
    return F.trunc(utc_date(ts), "month")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(d), "month")


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Whole months from one month start to another (both first days)."""
    return F.months_between(_c(end), _c(start)).cast("int")


def month_label(d: Column | str) -> Column:
    """English three-letter month and four-digit year, e.g. ``Mar 2022``."""
    return F.date_format(_c(d), "MMM yyyy")
