"""Gold models: dimensions, run facts, and gap-filled daily, weekly and monthly aggregates per athlete."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    extract,
    lit,
    month,
    try_divide,
    weekofyear,
    zeroifnull,
)

from pacelake.functions.dates import calendar_parts, utc_day
from pacelake.functions.measures import to_minutes, stable_sum, total
from pacelake.operators.series import (
    date_spine,
    day_in_period_or_null,
    fill_missing_days,
)
from pacelake.periods import Period

# Metrics aggregated by day, week and month, mapped to their default values for rest days.
REST_DAY_DEFAULTS = {
    "total_runs": 0,
    "total_distance_km": 0.0,
    "total_moving_time_min": 0.0,
    "total_elevation_m": 0.0,
}

FACT_COLUMNS = [
    "activity_id",
    "athlete_id",
    "name",
    "sport_type",
    "workout_type",
    "start_date",
    "date_day",
    "distance_km",
    "moving_time",
    "moving_time_min",
    "elapsed_time",
    "elevation_m",
    "avg_pace_min_per_km",
    "average_heartrate",
    "max_heartrate",
    "average_cadence",
    "calories",
    "gear_id",
    "gear_name",
    "source",
    "ingested_at",
]


def dim_date(spark: SparkSession, calendar: Period) -> DataFrame:
    """Build the date dimension, with one row per day and its calendar attributes."""
    return date_spine(spark, calendar).withColumns(calendar_parts(col("date_day")))


def dim_gear(raw_gear: DataFrame, stg_activities: DataFrame) -> DataFrame:
    """Build the gear dimension with cumulative distance from valid runs, ignoring the source-reported distance."""
    distance_by_gear = stg_activities.groupBy("gear_id").agg(
        stable_sum(col("distance_km")).alias("run_km")
    )
    return raw_gear.join(distance_by_gear, "gear_id", "left").select(
        "gear_id",
        "athlete_id",
        "name",
        "brand_name",
        "model_name",
        zeroifnull("run_km").alias("cumulative_distance_km"),
        "retired",
    )


def run_facts(stg_activities: DataFrame) -> DataFrame:
    """Return run facts without `gear_name`, so consumers that do not need it can skip the gear join."""
    derived_columns = {
        "date_day": utc_day("start_date"),
        "moving_time_min": to_minutes(col("moving_time")),
    }
    return stg_activities.withColumns(derived_columns).select(
        *(name for name in FACT_COLUMNS if name != "gear_name")
    )


def fct_activities(runs: DataFrame, raw_gear: DataFrame) -> DataFrame:
    """Enrich run facts with the gear name.

    There is no broadcast hint because the gear table grows with the number of athletes. Spark broadcasts it while
    it is under the broadcast threshold; above that, adaptive query execution splits skewed `gear_id` partitions.
    """
    gear_names = raw_gear.select("gear_id", col("name").alias("gear_name"))
    return runs.join(gear_names, "gear_id", "left").select(*FACT_COLUMNS)


def build_run_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute daily totals from run facts."""
    return [
        count("*").alias("total_runs"),
        total("distance_km").alias("total_distance_km"),
        total("moving_time_min").alias("total_moving_time_min"),
        total("elevation_m").alias("total_elevation_m"),
    ]


def fct_daily_training_log(runs: DataFrame, days: Period) -> DataFrame:
    """Return one row per day for every athlete with a run on any date. Runs are aggregated before gap filling."""
    daily_totals = runs.groupBy("athlete_id", day_in_period_or_null(days)).agg(
        *build_run_aggregates()
    )
    daily_log = fill_missing_days(
        daily_totals, ["athlete_id"], days.start, days.end, REST_DAY_DEFAULTS
    )
    return daily_log.withColumn("is_rest_day", col("total_runs") == 0)


def fct_weekly_summary(daily_log: DataFrame, iso_year: bool = False) -> DataFrame:
    """Compute totals and overall pace by athlete, year and ISO week number.

    Unless `iso_year` is set, rows are grouped by calendar year, which splits a week that spans a year boundary.
    """
    year = extract(lit("yearofweek"), "date_day") if iso_year else F.year("date_day")
    weekly = _roll_up(
        daily_log,
        "week_start_date",
        year.alias("year"),
        weekofyear("date_day").alias("week_number"),
    )
    return weekly.withColumn(
        "avg_pace_min_per_km", try_divide("total_moving_time_min", "total_distance_km")
    )


def fct_monthly_volume(daily_log: DataFrame) -> DataFrame:
    """Compute totals by athlete and calendar month."""
    return _roll_up(
        daily_log,
        "month_start_date",
        F.year("date_day").alias("year"),
        month("date_day").alias("month"),
    )


def _roll_up(daily_log: DataFrame, start_column: str, *period: Column) -> DataFrame:
    aggregates = [F.sum(name).alias(name) for name in REST_DAY_DEFAULTS]
    return daily_log.groupBy("athlete_id", *period).agg(
        F.min("date_day").alias(start_column), *aggregates
    )
