"""Datasets for the performance page: pace trend, pace vs. heart rate, time in zones, and cadence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, datediff, explode, when

from pacelake.dashboard.selection import Selection
from pacelake.functions.dates import date_sequence, start_of_week
from pacelake.functions.measures import to_minutes
from pacelake.models.metrics import ROLLING_PACES
from pacelake.operators.histogram import compute_histogram
from pacelake.operators.series import join_matching_periods, cross_join_periods
from pacelake.periods import span

CADENCE_BIN_WIDTH = 2
# Ranges of up to this many days have too few weekly points for a line chart, so they use daily granularity.
MAX_DAILY_RANGE_DAYS = 8


def pace_trend_by_range(selection: Selection) -> DataFrame:
    """Return the pace trend per date range: one point per week starting in it, or one per day for short ranges."""
    week, point, start, end = (
        col(name)
        for name in ("week_start_date", "point_date", "period_start", "period_end")
    )
    is_daily = datediff(end, start) < MAX_DAILY_RANGE_DAYS
    point_dates = when(is_daily, date_sequence(start, end)).when(
        week.between(start, end), array(week)
    )
    # Pair every week with every day and aggregate conditionally, so a day with no matching week still gets a row.
    is_matching_week = week == when(is_daily, start_of_week(point)).otherwise(point)
    pace_cols = {"weekly_pace": "avg_pace_min_per_km"} | {
        name: name for name in ROLLING_PACES
    }
    return (
        cross_join_periods(selection.models.pace_trend, selection.date_ranges())
        .withColumn("point_date", explode(point_dates))
        .groupBy("athlete_id", "preset", "point_date")
        .agg(
            *(
                F.max(when(is_matching_week, col(source))).alias(name)
                for name, source in pace_cols.items()
            )
        )
    )


def pace_heartrate_points(selection: Selection) -> DataFrame:
    """Return one row per selected run for the pace vs. heart rate chart."""
    return selection.models.run_facts.filter(selection.shows_run()).select(
        "activity_id",
        "athlete_id",
        "date_day",
        "name",
        "distance_km",
        "avg_pace_min_per_km",
        "average_heartrate",
        "workout_type",
    )


def zone_minutes(selection: Selection) -> DataFrame:
    """Return total minutes per athlete, date range and heart-rate zone, across all sports and workout types."""
    periods = selection.date_ranges()
    return (
        join_matching_periods(selection.models.zone_time_during(span(periods)), periods)
        .groupBy("athlete_id", "preset", "zone")
        .agg(to_minutes(F.sum("total_seconds_in_zone")).alias("total_minutes"))
    )


def cadence_by_workout(selection: Selection) -> DataFrame:
    """Return mean cadence (steps per minute) per athlete, date range and workout type, weighting runs equally."""
    periods = selection.date_ranges()
    runs_df = join_matching_periods(
        selection.models.run_facts.filter(selection.shows_run(span(periods))), periods
    )
    return runs_df.groupBy("athlete_id", "preset", "workout_type").agg(
        avg("average_cadence").alias("avg_cadence")
    )


def cadence_histogram(selection: Selection) -> DataFrame:
    """Return the cadence histogram across all athletes' valid runs, as a baseline for comparison."""
    histogram_df = compute_histogram(
        selection.models.run_facts, "average_cadence", CADENCE_BIN_WIDTH
    )
    return histogram_df.withColumnRenamed("row_count", "run_count")
