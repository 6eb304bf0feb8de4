"""Calendar rules used by the reports (all in UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """A ``date`` from a ``date``, ``datetime`` or ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    """A date literal."""
    return F.lit(as_date(value))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp; the session time zone is UTC."""
    return F.to_date(ts)


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions truncated toward zero.

    0.9 s to 3.1 s is 2 seconds: the difference is taken in microseconds and
    then truncated, rather than subtracting whole-second clocks.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros / F.lit(1_000_000)).cast("bigint")


def years_between(later: Column, earlier: Column) -> Column:
    """Calendar-year boundaries crossed: year(later) - year(earlier)."""
    return F.year(later) - F.year(earlier)


def days_between(later: Column, earlier: Column) -> Column:
    """Days from ``earlier`` to ``later`` as an int."""
    return F.datediff(later, earlier)
