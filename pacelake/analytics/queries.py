"""Predefined analytics queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.analytics import duplicates, efforts, fitness, places, sketches, tracks
from pacelake.models.catalog import Models
from pacelake.sources.tables import InputFolder


def gps_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, elevation gain and bounding box of each GPS track."""
    return tracks.summarize_tracks(InputFolder(spark, data_dir).read("raw_streams"))


def route_polyline_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored route polyline into points."""
    return tracks.decode_route_points(
        InputFolder(spark, data_dir).read("raw_activities")
    )


def best_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest 1, 5 and 10 km segments of each valid run, flagging personal records."""
    models = Models.over_folder(spark, data_dir)
    return efforts.best_efforts(models.stg_activities, models["raw_streams"])


def duplicate_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads of the same activity, which inflate all totals."""
    return duplicates.find_duplicate_groups(
        InputFolder(spark, data_dir).read("raw_activities")
    )


def start_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster activity start locations."""
    return places.cluster_start_places(
        InputFolder(spark, data_dir).read("raw_activities")
    )


def approx_busy_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map cells that contain at least 0.2% of all GPS samples."""
    return places.find_busy_map_cells(InputFolder(spark, data_dir).read("raw_streams"))


def exponential_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's fitness, fatigue and form using daily exponential decay instead of simple averages."""
    return fitness.compute_exponential_load(
        Models.over_folder(spark, data_dir).fct_daily_training_log
    )


def pace_heartrate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress heart rate on road pace for each athlete, as a measure of running efficiency."""
    return fitness.regress_heartrate_on_pace(
        Models.over_folder(spark, data_dir).stg_activities
    )


def approx_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly pace percentiles per workout type, as a benchmark for individual runners."""
    models = Models.over_folder(spark, data_dir)
    return sketches.pace_quantiles(models.run_facts, models.logged_days)


def approx_heartrate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each athlete's heart-rate percentiles over all samples, as a basis for personal zones."""
    models = Models.over_folder(spark, data_dir)
    return sketches.heartrate_quantiles(models.stg_activities, models["raw_streams"])


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active athletes for each calendar day to date."""
    models = Models.over_folder(spark, data_dir)
    return sketches.active_athletes(models.run_facts, models.logged_days)
