"""Expressions for unit conversion, rounding and missing sensor readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    rint,
    try_divide,
    when,
)

# Pace bounds in minutes per kilometre. A run outside them is almost certainly a recording error.
FASTEST_PLAUSIBLE_PACE = 2.0
SLOWEST_PLAUSIBLE_PACE = 30.0


def to_kilometres(metres: Column) -> Column:
    return metres / 1000.0


def to_minutes(seconds: Column) -> Column:
    return seconds / 60.0


def to_hours(seconds: Column) -> Column:
    return seconds / 3600.0


def to_decimetres(metres: Column) -> Column:
    """Convert to whole decimetres so that distances can be subtracted and compared exactly."""
    return F.round(metres * 10)


def pace(seconds: Column, metres: Column) -> Column:
    """Return the pace in minutes per kilometre, or null if the distance is not positive."""
    return when(metres > 0, try_divide(to_minutes(seconds), to_kilometres(metres)))


def is_plausible_pace(minutes_per_km: Column) -> Column:
    return minutes_per_km.between(FASTEST_PLAUSIBLE_PACE, SLOWEST_PLAUSIBLE_PACE)


def round_float_noise(value: Column) -> Column:
    """Round to 9 decimal places so that floating-point summation order cannot affect threshold comparisons."""
    return F.round(value, 9)


def tenths(value: Column) -> Column:
    """Round to one decimal place, with ties to even."""
    return rint(value * 10) / 10


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to a range. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value.isNotNull(), greatest(least(value, lit(upper)), lit(lower)))


def is_valid_reading(value: Column) -> Column:
    """Check whether a sensor reading is present. Dropouts are stored as null or NaN."""
    return value.isNotNull() & ~isnan(value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def stable_sum(value: Column) -> Column:
    """Like `total`, but avoids floating-point error that could change the displayed rounding of a sum over many rows.

    Measured values are whole numbers when scaled by 1e6, and doubles sum those exactly in any order.
    """
    return total(value * 1e6) / 1e6
