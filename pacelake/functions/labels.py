"""Ordered classification rules that map activity names and metrics to user-facing labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Workout types in order of precedence, each with the keywords to match in a run's name.
WORKOUT_KEYWORDS = {
    "Tempo": ("tempo",),
    "Intervals": ("interval", "workout"),
    "Long Run": ("long",),
    "Easy": ("easy", "recovery"),
    "Race": ("race",),
}
DEFAULT_WORKOUT = "Base Run"

# A weekly fitness increase above this threshold, in kilometres per day, is an injury risk.
RISKY_RAMP = 8

# Expected shoe lifespan, and the percent-used thresholds for a warning and for replacement.
GEAR_LIFE_KM = 700
WARNING_PERCENT = 70
REPLACE_PERCENT = 100


def first_matching_label(
    rules: Sequence[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `default` if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for condition, label in rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def workout_type(name: Column) -> Column:
    """Classify a run by its name. Keywords match as substrings, case-insensitively for ASCII letters only."""
    rules = [
        (name.rlike(f"(?i){'|'.join(keywords)}"), label)
        for label, keywords in WORKOUT_KEYWORDS.items()
    ]
    return first_matching_label(rules, DEFAULT_WORKOUT)


def form_band(tsb: Column) -> Column:
    """Classify training stress balance (TSB, fitness minus fatigue) into a form band."""
    bands = [
        (tsb.isNull(), "No data"),
        (tsb > 10, "Detraining"),
        (tsb > 3, "Fresh"),
        (tsb >= -4, "Optimal"),
        (tsb >= -10, "Heavy"),
    ]
    return first_matching_label(bands, "Overreaching")


def ramp_band(ramp: Column) -> Column:
    """Classify the ramp rate (weekly change in fitness) into a risk band."""
    bands = [
        (ramp.isNull(), "No data"),
        (ramp < 0, "Detraining"),
        (ramp <= 3, "Conservative"),
        (ramp <= 5, "Optimal build"),
        (ramp <= RISKY_RAMP, "Aggressive"),
    ]
    return first_matching_label(bands, "High risk")


def wear_band(percent_used: Column) -> Column:
    """Classify gear wear by the percentage of its lifespan used."""
    bands = [
        (percent_used >= REPLACE_PERCENT, "replace"),
        (percent_used >= WARNING_PERCENT, "warning"),
    ]
    return first_matching_label(bands, "ok")
