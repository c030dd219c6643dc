"""Calendar helpers that do not depend on the session time zone.

All stamps in the data are instants; days and months are the UTC ones. The
helpers go through epoch seconds and ``date_from_unix_date`` so a session set to
another zone still sees UTC calendar fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400
NOON = 43200


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / (DAY * 1_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    return F.trunc(utc_date(ts), "month")


def month_serial(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return year * 12 + month - 1
