"""Predict race times from the course and the athlete's training in the preceding weeks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    percentile_approx,
    try_divide,
    unix_date,
    zeroifnull,
)

from pacelake.functions.measures import clamp, is_plausible_pace
from pacelake.ml import features
from pacelake.ml.training import fit_linear, predict, publish
from pacelake.session import cached
from pacelake.warehouse import Warehouse

BUILD_UP_DAYS = 42
MIN_PRIOR_RUNS = 3

_COURSE_FEATURES = ["log_distance", "extra_climb", "extra_trail"]


def predict_race_times(
    warehouse: Warehouse, runs: DataFrame, cutoff_date: date
) -> DataFrame:
    """Fit the ratio of race pace to training pace on races before `cutoff_date`, and predict times for the rest."""
    is_test = col("date_day") >= cutoff_date
    actual = col("actual_seconds")
    with cached(_races_with_build_up(runs)) as races:
        model = fit_linear(races.filter(~is_test), _COURSE_FEATURES, "log_pace_ratio")
        race_pace = exp(col("prior_log_pace") + clamp(col("prediction"), -1, 1))
        predictions = predict(model, races.filter(is_test)).select(
            "activity_id",
            "athlete_id",
            "distance_km",
            "prior_runs",
            actual,
            (race_pace * 60 * col("distance_km")).alias("predicted_seconds"),
        )
        relative_error = F.abs(col("predicted_seconds") - actual) / actual
        metrics = {
            "races": count("*"),
            "median_relative_error": percentile_approx(relative_error, 0.5),
        }
        return publish(warehouse, "race_times", model, predictions, metrics)


def _races_with_build_up(runs: DataFrame) -> DataFrame:
    """Return races with rolling training features from the preceding `BUILD_UP_DAYS` days.

    Runs are pre-aggregated by athlete and day, so the window has one row per day regardless of the number of runs.
    """
    pace = col("avg_pace_min_per_km")
    km = col("distance_km")
    feature_exprs = {
        "log_pace": features.log_pace(pace),
        "climb": features.climb_per_km(col("elevation_m"), km),
        "trail": features.is_trail(),
    }
    valid_runs = runs.filter(
        col("start_date").isNotNull() & is_plausible_pace(pace)
    ).withColumns(feature_exprs)
    lookback = (
        Window.partitionBy("athlete_id")
        .orderBy(unix_date("date_day"))
        .rangeBetween(-BUILD_UP_DAYS, -1)
    )
    prior_means = [
        try_divide(
            F.sum(F.sum(name)).over(lookback), F.sum(count(name)).over(lookback)
        ).alias(f"prior_{name}")
        for name in feature_exprs
    ]
    prior_runs = F.sum(count("*")).over(lookback).alias("prior_runs")
    rolling_stats = valid_runs.groupBy("athlete_id", "date_day").agg(
        prior_runs, *prior_means
    )
    return (
        valid_runs.filter(col("workout_type") == "Race")
        .join(
            rolling_stats.filter(col("prior_runs") >= MIN_PRIOR_RUNS),
            ["athlete_id", "date_day"],
        )
        .select(
            "activity_id",
            "athlete_id",
            "date_day",
            "distance_km",
            "prior_runs",
            "prior_log_pace",
            col("moving_time").alias("actual_seconds"),
            features.log_distance(km).alias("log_distance"),
            zeroifnull(col("climb") - col("prior_climb")).alias("extra_climb"),
            (col("trail") - col("prior_trail")).alias("extra_trail"),
            (col("log_pace") - col("prior_log_pace")).alias("log_pace_ratio"),
        )
    )
