"""Calendar columns in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(instant: str | Column) -> Column:
    """The UTC calendar day of a timestamp."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def month_of(day: str | Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")
