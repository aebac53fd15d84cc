"""Predefined queries that each build one model from a data directory: silver models as views, the rest as tables."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.models import gold
from pacelake.models.catalog import Models
from pacelake.warehouse import Warehouse


def stg_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid runs with workout type, distance in kilometres, pace and steps per minute."""
    return _create_temp_view(spark, data_dir, "stg_activities")


def stg_gps_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor samples that have GPS coordinates."""
    return _create_temp_view(spark, data_dir, "stg_gps_points")


def stg_heartrate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds spent in each heart-rate zone per activity."""
    return _create_temp_view(spark, data_dir, "stg_heartrate_zones")


def stg_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all laps with distance in kilometres and pace."""
    return _create_temp_view(spark, data_dir, "stg_splits")


def dim_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gear with its cumulative run distance in kilometres."""
    return _build_table(spark, data_dir, "dim_gear")


def fct_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per valid run."""
    return _build_table(spark, data_dir, "fct_activities")


def fct_daily_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per athlete, including rest days."""
    return _build_table(spark, data_dir, "fct_daily_training_log")


def fct_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals and overall pace per athlete."""
    return _build_table(spark, data_dir, "fct_weekly_summary")


def iso_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly summary by ISO year, so weeks spanning New Year aren't split. The result isn't stored."""
    return gold.fct_weekly_summary(
        Models.over_folder(spark, data_dir).fct_daily_training_log, iso_year=True
    )


def fct_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per athlete."""
    return _build_table(spark, data_dir, "fct_monthly_volume")


def training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fitness, fatigue and form per athlete."""
    return _build_table(spark, data_dir, "training_load")


def pace_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly pace per athlete with 4-, 8- and 12-week rolling averages."""
    return _build_table(spark, data_dir, "pace_trend")


def hr_zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time spent in each heart-rate zone per athlete and day."""
    return _build_table(spark, data_dir, "hr_zone_distribution")


def _create_temp_view(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Register the model as a temporary view to avoid overwriting an attached warehouse's catalog views."""
    Models.over_folder(spark, data_dir)[model].createOrReplaceTempView(
        f"silver_{model}"
    )
    return spark.table(f"silver_{model}")


def _build_table(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, model)
    table_df = Models.over_folder(spark, data_dir).store(model, warehouse)
    warehouse.commit()
    return table_df
