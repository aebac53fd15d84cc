"""Metrics models: training load, pace trend and daily time in heart-rate zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from pacelake.functions.measures import round_float_noise, to_minutes
from pacelake.operators.series import trailing_window

FITNESS_DAYS = 42
FATIGUE_DAYS = 7
ROLLING_PACES = {"rolling_4w_pace": 4, "rolling_8w_pace": 8, "rolling_12w_pace": 12}


def training_load(daily_log: DataFrame) -> DataFrame:
    """Compute daily fitness, fatigue and form for each athlete."""
    return with_training_load(
        daily_log.select(
            "athlete_id", "date_day", col("total_distance_km").alias("daily_distance")
        )
    )


def with_training_load(daily_df: DataFrame) -> DataFrame:
    """Add fitness (`ctl`) and fatigue (`atl`) as simple moving averages, and form (`tsb`) as their difference.

    The averages are taken over `daily_distance`, which must have no missing days.
    """
    rolling_averages = {
        "ctl": avg("daily_distance").over(trailing_window(FITNESS_DAYS, "date_day")),
        "atl": avg("daily_distance").over(trailing_window(FATIGUE_DAYS, "date_day")),
    }
    return daily_df.withColumns(rolling_averages).withColumn(
        "tsb", round_float_noise(col("ctl") - col("atl"))
    )


def pace_trend(weekly_summary: DataFrame) -> DataFrame:
    """Compute rolling averages of weekly pace. Weeks without runs count towards the window size but not the average."""
    rolling_averages = [
        avg("avg_pace_min_per_km")
        .over(trailing_window(weeks, "week_start_date"))
        .alias(name)
        for name, weeks in ROLLING_PACES.items()
    ]
    return weekly_summary.select(
        "athlete_id", "week_start_date", "avg_pace_min_per_km", *rolling_averages
    )


def hr_zone_distribution(runs: DataFrame, zone_seconds: DataFrame) -> DataFrame:
    """Sum time per athlete, day and zone. Each run is attributed entirely to its start date."""
    return (
        zone_seconds.join(runs, "activity_id")
        .groupBy("athlete_id", "date_day", "zone")
        .agg(F.sum("seconds_in_zone").alias("total_seconds_in_zone"))
        .withColumn("total_minutes_in_zone", to_minutes(col("total_seconds_in_zone")))
    )
