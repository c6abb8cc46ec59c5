"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of full calendar years from `start` to `end`, negative if `end` is earlier.

    A year is complete on the anniversary date, which for February 29 is March 1 in non-leap
    years. Both rules follow from subtracting the dates as yyyymmdd integers.
    """

    def to_yyyymmdd(column: Column) -> Column:
        return (
            F.year(column).cast("long") * 10_000
            + F.month(column) * 100
            + F.dayofmonth(column)
        )

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int")


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def in_year(column: str, year: int) -> Column:
    """Check whether a date is in `year`, using a range to allow Parquet predicate pushdown."""
    return F.col(column).between(date(year, 1, 1), date(year, 12, 31))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
