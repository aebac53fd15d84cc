"""Silver models: row-level cleaning and unit conversion of bronze data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pacelake.functions.labels import workout_type
from pacelake.functions.measures import to_kilometres, pace

RUN_SPORTS = ("Run", "TrailRun")


def is_timed_run() -> Column:
    """Return a predicate matching bronze runs with positive distance and moving time."""
    return (
        col("sport_type").isin(*RUN_SPORTS)
        & (col("distance") > 0)
        & (col("moving_time") > 0)
    )


def is_valid_run() -> Column:
    """Return a predicate matching timed runs with the heart rate, cadence and gear id required for analytics."""
    has_sensor_data = (
        col("average_heartrate").isNotNull() & col("average_cadence").isNotNull()
    )
    return is_timed_run() & has_sensor_data & col("gear_id").isNotNull()


def stg_activities(raw_activities: DataFrame) -> DataFrame:
    """Select valid runs, derive workout type from the name, and convert single-leg cadence to steps per minute."""
    distance = col("distance")
    return raw_activities.filter(is_valid_run()).select(
        "activity_id",
        "athlete_id",
        "name",
        "sport_type",
        workout_type(col("name")).alias("workout_type"),
        "start_date",
        to_kilometres(distance).alias("distance_km"),
        "moving_time",
        "elapsed_time",
        col("total_elevation_gain").alias("elevation_m"),
        pace(col("moving_time"), distance).alias("avg_pace_min_per_km"),
        "average_heartrate",
        "max_heartrate",
        (col("average_cadence") * 2).alias("average_cadence"),
        "calories",
        "gear_id",
        "start_latlng",
        "map_polyline",
        "source",
        "ingested_at",
    )


def stg_gps_points(raw_streams: DataFrame) -> DataFrame:
    """Select samples with non-null latitude and longitude. Coordinates are not checked for plausibility."""
    return raw_streams.filter(
        col("latitude").isNotNull() & col("longitude").isNotNull()
    ).select(
        "activity_id",
        "time_offset",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        col("distance").alias("cumulative_distance_m"),
        "source",
        "ingested_at",
    )


def stg_splits(raw_laps: DataFrame) -> DataFrame:
    """Return all laps with distance in kilometres and pace."""
    distance = col("distance")
    return raw_laps.select(
        "activity_id",
        "lap_index",
        to_kilometres(distance).alias("lap_distance_km"),
        "elapsed_time",
        "moving_time",
        pace(col("moving_time"), distance).alias("pace_min_per_km"),
        "average_heartrate",
        "max_heartrate",
        "average_cadence",
    )
