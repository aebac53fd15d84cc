"""Built-in queries that stream a data folder into a new warehouse and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.models.zones import collect_zones
from pacelake.plans import bronze
from pacelake.sources.sensor_feed import BASE_MEASURES
from pacelake.sources.tables import InputFolder
from pacelake.streaming.bronze_sync import sync_activities, sync_samples
from pacelake.streaming.daily_totals import DAILY_TOTALS_TABLE, keep_daily_totals
from pacelake.streaming.delivery_match import DELIVERY_PAIRS_TABLE, keep_delivery_pairs
from pacelake.streaming.gear_alerts import GEAR_ALERTS_TABLE, keep_gear_alerts
from pacelake.streaming.quality_monitor import (
    DELIVERY_QUALITY_TABLE,
    monitor_deliveries,
)
from pacelake.streaming.zone_seconds import ZONE_SECONDS_TABLE, keep_zone_seconds
from pacelake.warehouse import Warehouse


def stream_activity_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the activity delivery stream into the existing activities and return the result."""
    warehouse = Warehouse.scratch(spark, "activity-sync")
    inputs = InputFolder(spark, data_dir)
    bronze.adopt_tables(warehouse, inputs, ["raw_activities"])
    sync_activities(warehouse, inputs.stream("activity_payloads")).awaitTermination()
    return bronze.read_table(warehouse.reopen(), "raw_activities")


def stream_sample_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the sensor response stream into one row per activity and second."""
    warehouse = Warehouse.scratch(spark, "sample-sync")
    inputs = InputFolder(spark, data_dir)
    sync_samples(warehouse, inputs.stream("stream_payloads")).awaitTermination()
    samples = bronze.read_table(warehouse.reopen(), "raw_streams")
    return samples.select("activity_id", "time_offset", *BASE_MEASURES, "ingested_at")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's daily run totals from the activity delivery stream, including edits."""
    warehouse = Warehouse.scratch(spark, "daily-totals")
    inputs = InputFolder(spark, data_dir)
    keep_daily_totals(warehouse, inputs.stream("activity_payloads")).awaitTermination()
    return warehouse.reopen().read(DAILY_TOTALS_TABLE)


def stream_zone_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each activity's time in heart-rate zones from the sample stream."""
    warehouse = Warehouse.scratch(spark, "zone-seconds")
    inputs = InputFolder(spark, data_dir)
    zones = collect_zones(inputs.read("hr_zones"))
    keep_zone_seconds(warehouse, inputs.stream("raw_streams"), zones).awaitTermination()
    return warehouse.reopen().read(ZONE_SECONDS_TABLE)


def stream_gear_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in the activity stream at which gear reached 70 and 100 percent of its lifespan."""
    warehouse = Warehouse.scratch(spark, "gear-alerts")
    inputs = InputFolder(spark, data_dir)
    keep_gear_alerts(
        warehouse, inputs.stream("raw_activities"), lambda: inputs.read("raw_gear")
    ).awaitTermination()
    return warehouse.reopen().read(GEAR_ALERTS_TABLE)


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each activity delivery to the next sensor response, if any."""
    warehouse = Warehouse.scratch(spark, "delivery-match")
    inputs = InputFolder(spark, data_dir)
    feeds = inputs.stream("activity_payloads"), inputs.stream("stream_payloads")
    keep_delivery_pairs(warehouse, *feeds).awaitTermination()
    return warehouse.reopen().read(DELIVERY_PAIRS_TABLE)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and incomplete activity deliveries per 15-minute window."""
    warehouse = Warehouse.scratch(spark, "quality-monitor")
    inputs = InputFolder(spark, data_dir)
    monitor_deliveries(warehouse, inputs.stream("activity_payloads")).awaitTermination()
    return warehouse.reopen().read(DELIVERY_QUALITY_TABLE)
