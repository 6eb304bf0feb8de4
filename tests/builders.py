"""Small helpers for building raw tables from literal rows in tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohortlens.sources.tables import schema_of

UTC = dt.timezone.utc


def ts(y, m, d, hh=0, mm=0, ss=0.0) -> dt.datetime:
    """A UTC timestamp; fractional seconds become microseconds."""
    whole = int(ss)
    micros = round((ss - whole) * 1_000_000)
    return dt.datetime(y, m, d, hh, mm, whole, micros, tzinfo=UTC)


def at(seconds: float, base: dt.datetime | None = None) -> dt.datetime:
    """``seconds`` after 2024-02-01 00:00:00 UTC (or after ``base``)."""
    start = base or ts(2024, 2, 1)
    return start + dt.timedelta(microseconds=round(seconds * 1_000_000))


def table(spark, name: str, rows: list[tuple]):
    """A raw table with its declared schema."""
    return spark.createDataFrame(rows, schema_of(name))


def user(uid, role, created=None, is_test=False, deleted=None, gender=None, birthday=None,
         insight=None, account=None):
    return (uid, role, is_test, created or ts(2024, 1, 1), deleted, gender, birthday, insight,
            account)


def event(eid, uid, name, when, lwt=None, creator=None, length=None):
    return (eid, None if uid is None else str(uid), name, when, lwt, creator, length)


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))
