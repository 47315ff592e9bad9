"""Calendar functions for dates and wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "quarter": F.quarter,
    "day_of_week": F.dayofweek,
}


def calendar_columns(date_col: ColumnOrName, *parts: str) -> list[Column]:
    """Extract the given date parts as smallints. ``day_of_week`` is 1 on Sunday, 7 on Saturday."""
    return [
        _CALENDAR_PARTS[part](date_col).cast("smallint").alias(part) for part in parts
    ]


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(as_date(timestamp), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds between two timestamps, ignoring daylight saving changes."""
    return (as_column(end) - as_column(start)).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY
