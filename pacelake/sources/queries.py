"""Predefined queries for inspecting the parsed deliveries and device records in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.schemas import LAP_MEASURES
from pacelake.sources.activity_feed import (
    explode_laps,
    deduplicate_activities,
    get_recent_activities_per_athlete,
    parse_activities,
)
from pacelake.sources.deliveries import accepted, deduplicate_deliveries
from pacelake.sources.device_records import normalize_records
from pacelake.sources.gear_feed import get_first_gear_per_sync, parse_gear
from pacelake.sources.sensor_feed import (
    BASE_MEASURES,
    POSITION_MEASURES,
    explode_samples,
    get_latest_positions,
    parse_recordings,
)
from pacelake.sources.tables import InputFolder


def land_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened bronze row per activity, taken from its latest response."""
    deliveries = InputFolder(spark, data_dir).read("activity_payloads")
    return deduplicate_activities(accepted(parse_activities(deliveries)))


def newest_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's five most recent activities, as a nightly sync would select them, without merging."""
    return get_recent_activities_per_athlete(land_activities(spark, data_dir))


def land_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kilometre splits from every accepted activity response."""
    deliveries = InputFolder(spark, data_dir).read("activity_payloads")
    laps = explode_laps(accepted(parse_activities(deliveries, with_splits=True)))
    return laps.select(
        "delivery_id", "element_no", "activity_id", "lap_index", *LAP_MEASURES
    ).distinct()


def land_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample from every accepted sensor response."""
    deliveries = InputFolder(spark, data_dir).read("stream_payloads")
    samples = explode_samples(
        deduplicate_deliveries(accepted(parse_recordings(deliveries)))
    )
    return samples.select(
        "delivery_id", "sample_no", "activity_id", "time_offset", *BASE_MEASURES
    )


def land_stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and speeds from sensor responses, which the default load omits."""
    deliveries = InputFolder(spark, data_dir).read("stream_payloads")
    return get_latest_positions(
        accepted(parse_recordings(deliveries, POSITION_MEASURES))
    )


def land_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record for each gear item in each sync run."""
    deliveries = InputFolder(spark, data_dir).read("gear_payloads")
    detail_cols = ["name", "brand_name", "model_name", "distance", "retired"]
    earliest_gear = get_first_gear_per_sync(accepted(parse_gear(deliveries)))
    return earliest_gear.select(
        "sync_id", "gear_id", "delivery_id", "athlete_id", "fetched_at", *detail_cols
    )


def fit_records_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded device records with warehouse column names, positions in degrees and time offsets."""
    return normalize_records(InputFolder(spark, data_dir).read("fit_records"))
