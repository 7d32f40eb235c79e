"""UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "MM")


def week_start(day: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)).cast("int"))


def as_date(value) -> _dt.date:
    """A date from a ``date``, ``datetime`` or ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def utc_midnight(value) -> Column:
    """Timestamp literal of UTC midnight of a date."""
    d = as_date(value)
    secs = int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(secs))


def first_of_month(value) -> _dt.date:
    """First day of the month of a date."""
    return as_date(value).replace(day=1)
