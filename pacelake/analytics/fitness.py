"""Additional fitness metrics: exponentially weighted training load and regression of heart rate on pace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    regr_intercept,
    regr_slope,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from pacelake.functions.arrays import scan_array
from pacelake.functions.measures import round_float_noise, is_plausible_pace
from pacelake.models.metrics import FATIGUE_DAYS, FITNESS_DAYS

# Minimum sample size and pace range for a meaningful per-athlete regression.
MIN_RUNS_FOR_FIT = 5
MIN_PACE_SPREAD = 0.001


def compute_exponential_load(daily_log: DataFrame) -> DataFrame:
    """Compute fitness and fatigue as exponential moving averages over the full history, and form as their difference.

    The recurrence is evaluated over one array per athlete, with one element per calendar day.
    """
    distances = col("days.total_distance_km")

    def compute_ewma(decay_days: int) -> Column:
        return scan_array(
            distances, 0.0, lambda acc, distance: acc + (distance - acc) / decay_days
        )

    series = arrays_zip(
        col("days.date_day").alias("date_day"),
        distances.alias("daily_distance"),
        compute_ewma(FITNESS_DAYS).alias("fitness"),
        compute_ewma(FATIGUE_DAYS).alias("fatigue"),
    )
    return (
        daily_log.groupBy("athlete_id")
        .agg(
            sort_array(collect_list(struct("date_day", "total_distance_km"))).alias(
                "days"
            )
        )
        .select("athlete_id", inline(series))
        .withColumn("form", round_float_noise(col("fitness") - col("fatigue")))
    )


def regress_heartrate_on_pace(runs: DataFrame, sport: str = "Run") -> DataFrame:
    """Fit a least-squares regression of heart rate on pace per athlete, using only runs with a plausible pace."""
    pace = col("avg_pace_min_per_km")
    heartrate = col("average_heartrate")
    correlation = try_divide(
        covar_pop(heartrate, pace), stddev_pop(heartrate) * stddev_pop(pace)
    )
    return (
        runs.filter((col("sport_type") == sport) & is_plausible_pace(pace))
        .groupBy("athlete_id")
        .agg(
            count("*").alias("run_count"),
            round_float_noise(regr_slope(heartrate, pace)).alias("slope"),
            round_float_noise(regr_intercept(heartrate, pace)).alias("intercept"),
            when(
                F.max(heartrate) > F.min(heartrate), round_float_noise(correlation)
            ).alias("correlation"),
            (F.max(pace) - F.min(pace)).alias("pace_spread"),
        )
        .filter(
            (col("run_count") >= MIN_RUNS_FOR_FIT)
            & (col("pace_spread") > MIN_PACE_SPREAD)
        )
        .drop("pace_spread")
    )
