"""Features shared by the ML models. All are bounded so that a single outlier cannot distort a fit."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, log, try_divide, when, zeroifnull

from pacelake.functions.measures import clamp, is_plausible_pace
from pacelake.operators.groups import with_group_aggregates

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a run is in the holdout set. Splitting by id keeps the train/test assignment stable."""
    return col("activity_id") % HOLDOUT_MODULUS == 0


def log_pace(minutes_per_km: Column) -> Column:
    """Return the log of the pace, or null for an implausible pace, which does not reflect effort."""
    return when(is_plausible_pace(minutes_per_km), log(minutes_per_km))


def log_distance(km: Column) -> Column:
    return log(clamp(km, 0.5, 100))


def climb_per_km(elevation_m: Column, km: Column) -> Column:
    return clamp(try_divide(elevation_m, km), 0, 100)


def is_trail() -> Column:
    """Return 1 for a trail run, otherwise 0."""
    return (col("sport_type") == "TrailRun").cast("double")


def surge() -> Column:
    """Return a bronze activity's ratio of max speed to average speed, which is high for interval sessions."""
    return clamp(try_divide("max_speed", "average_speed"), 1, 3)


def center_by_athlete(
    runs: DataFrame, feature_exprs: Mapping[str, Column], **aggregates: Column
) -> DataFrame:
    """Add each feature centered on the athlete's mean, filling missing values with 0.

    An easy pace for one runner is race pace for another, so only centered values are comparable across
    athletes. Any extra per-athlete `aggregates` are added in the same pass.
    """
    means = {f"usual_{name}": avg(name) for name in feature_exprs}
    runs_with_means = with_group_aggregates(
        runs.withColumns(dict(feature_exprs)),
        ["athlete_id"],
        col("activity_id"),
        **means,
        **aggregates,
    )
    centered_exprs = {
        name: zeroifnull(col(name) - col(f"usual_{name}")) for name in feature_exprs
    }
    return runs_with_means.withColumns(centered_exprs).drop(*means)
