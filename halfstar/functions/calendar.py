"""UTC date and time expressions over epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
EPOCH_YEAR = 1970


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_time(ts_col: str = "ts") -> Column:
    """Return the UTC time as a timestamp without time zone."""
    return F.timestamp_add("SECOND", ts_col, _epoch())


def utc_date(ts_col: str = "ts") -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(F.floor(F.col(ts_col) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts_col: str = "ts") -> Column:
    """Return the UTC year."""
    return F.year(utc_date(ts_col))


def months_since_epoch(ts_col: str = "ts") -> Column:
    """Return the number of UTC calendar months since January 1970."""
    date = utc_date(ts_col)
    return (F.year(date) - EPOCH_YEAR) * 12 + F.month(date) - 1


def nearest_month(ts_col: str = "ts") -> Column:
    """Round to the nearest first day of a month. The exact midpoint of a month rounds up."""
    month_start = F.trunc(utc_date(ts_col), "month")
    next_month = F.add_months(month_start, 1)
    midpoint = (F.unix_date(month_start) + F.unix_date(next_month)).cast("long") * (
        SECONDS_PER_DAY // 2
    )
    return F.when(F.col(ts_col) < midpoint, month_start).otherwise(next_month)
