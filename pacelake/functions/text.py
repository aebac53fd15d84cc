"""Expressions for formatting values for display and parsing raw text into numbers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    concat,
    floor,
    format_number,
    lit,
    lpad,
    sort_array,
    when,
)

_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def round_half_up(value: Column, scale: int) -> Column:
    """Cast a double to a decimal of scale 9 to remove floating-point noise, then round with ties away from zero."""
    return F.round(value.try_cast("decimal(38,9)"), scale)


def format_fixed(value: Column, scale: int, unit: str = "") -> Column:
    """Format with `scale` decimal places, e.g. `1234.5 km`. A value that rounds to zero has no minus sign."""
    return concat(round_half_up(value, scale).cast("string"), lit(unit))


def grouped_text(value: Column, unit: str = "") -> Column:
    """Format as an integer with thousands separators, e.g. `1,235 m`."""
    return concat(format_number(round_half_up(value, 0), 0), lit(unit))


def pace_text(pace: Column, unit: str = "") -> Column:
    """Format a pace in minutes as `M:SS`, truncating the seconds. Return null for a null or negative pace.

    Arithmetic uses the input's data type: the double 5.1 gives `5:05`, while the decimal 5.10 gives `5:06`.
    """
    minutes = floor(pace)
    seconds = lpad(floor((pace % 1) * 60).cast("string"), 2, "0")
    return when(pace >= 0, concat(minutes.cast("string"), lit(":"), seconds, lit(unit)))


def concat_distinct(value: Column | str) -> Column:
    """Aggregate distinct values into a sorted, comma-separated string. Intended for low-cardinality columns."""
    return array_join(sort_array(collect_set(value)), ", ")


def parse_number(text: Column) -> Column:
    """Parse a number as a double, or null if invalid. A plain cast would also accept `NaN`, `Infinity` and `7d`."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. The time zone defaults to UTC."""
    zoned_text = when(text.rlike(rf"\A{_ISO_TIME_PATTERN}{_ISO_ZONE_PATTERN}\z"), text)
    return zoned_text.when(
        text.rlike(rf"\A{_ISO_TIME_PATTERN}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")
