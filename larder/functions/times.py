"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC calendar month, as a date."""
    utc_date = F.date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))
    return F.trunc(utc_date, "month")
