"""Date and time expressions. Dates are in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    month,
    quarter,
    sequence,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
    year,
)

from pacelake.periods import Period, start_of_day_utc

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def is_in_period(instant: Column, period: Period) -> Column:
    """Check whether a timestamp falls within the period, end date included. Supports Parquet predicate pushdown."""
    return (instant >= start_of_day_utc(period.start)) & (
        instant < start_of_day_utc(period.end + timedelta(days=1))
    )


def start_of_week(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, F.weekday(day))


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or null instead of a descending array if `end` is earlier."""
    return when(start <= end, sequence(start, end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND)


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return a date's calendar attributes, keyed by column name. Weeks and weekdays follow ISO 8601."""
    weekday = F.weekday(day) + 1
    return {
        "year": year(day),
        "month": month(day),
        "day_of_month": dayofmonth(day),
        "day_of_week_iso": weekday,
        "day_name": date_format(day, "EEEE"),
        "is_weekend": weekday >= 6,
        "week_number": weekofyear(day),
        "quarter": quarter(day),
    }
