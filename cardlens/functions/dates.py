"""Date helpers that work in UTC whatever the session time zone is."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(F.to_utc_timestamp(_c(col), F.current_timezone()))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_c(col), "month")


def utc_month(col: Column | str) -> Column:
    return month_start(utc_day(col))


def as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def utc_midnight(value: str | _dt.date) -> _dt.datetime:
    d = as_date(value)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def in_utc_days(col: Column | str, start: str | _dt.date, end: str | _dt.date) -> Column:
    """Timestamp falls on a UTC day in [start, end]; written as a plain range so
    the predicate reaches the Parquet scan."""
    lo = utc_midnight(start)
    hi = utc_midnight(as_date(end) + _dt.timedelta(days=1))
    c = _c(col)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def year_month_to_date(col: Column | str) -> Column:
    """Integer yyyyMM to the first day of that month."""
    return F.to_date(F.concat(_c(col).cast("string"), F.lit("01")), "yyyyMMdd")


def date_to_year_month(col: Column | str) -> Column:
    c = _c(col)
    return (F.year(c) * 100 + F.month(c)).cast("int")
