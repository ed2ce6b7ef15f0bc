"""Calendar arithmetic on dates and on timestamps without a time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    to_date,
    trunc,
    year,
)


def date_literal(value: date) -> Column:
    """Create a date literal that is independent of the system time zone and calendar."""
    return lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal; `F.lit` would convert it from the system time zone to the session's."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_month(column: str | Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def truncate_to_hour(column: str | Column) -> Column:
    """Truncate a timestamp to the hour; `date_trunc` would convert it through the session time zone."""
    parts = (year(column), month(column), dayofmonth(column), hour(column))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def month_diff(start: str | Column, end: str | Column) -> Column:
    """Return the number of month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("long")
