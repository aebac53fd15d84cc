"""Predefined queries that run data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.models.catalog import Models
from pacelake.quality import bronze_audits, coverage, delivery_audits, gate
from pacelake.quality.quarantine import QUARANTINE_TABLE, quarantine
from pacelake.sources.activity_feed import parse_activities
from pacelake.sources.deliveries import accepted
from pacelake.sources.gear_feed import parse_gear
from pacelake.sources.sensor_feed import parse_recordings
from pacelake.sources.tables import InputFolder
from pacelake.warehouse import Warehouse


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold suites and return one row per expectation with the quality gate status."""
    return gate.run_gate(Models.over_folder(spark, data_dir)).report(spark)


def quality_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activities that fail each expectation to a table so that they can be corrected."""
    return gate.write_failing_activities(
        Warehouse.scratch(spark, "failed-rows"), Models.over_folder(spark, data_dir)
    )


def run_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why stored activities are excluded from analytics, per athlete."""
    return bronze_audits.count_exclusion_reasons(
        InputFolder(spark, data_dir).read("raw_activities")
    )


def bronze_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the bronze tables for duplicate keys and for orphaned rows left by an interrupted load."""
    return bronze_audits.audit_integrity(Models.over_folder(spark, data_dir))


def lap_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each valid run's lap totals with its summary."""
    inputs = InputFolder(spark, data_dir)
    return bronze_audits.reconcile_laps(
        inputs.read("raw_activities"), inputs.read("raw_laps")
    )


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recording's gaps and dropouts, which distort its time in heart rate zones."""
    return coverage.sensor_coverage(InputFolder(spark, data_dir).read("raw_streams"))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payloads that cannot be loaded and return one row for each with its rejection reason."""
    warehouse = Warehouse.scratch(spark, "quarantine")
    inputs = InputFolder(spark, data_dir)
    quarantine(
        warehouse,
        activity=parse_activities(inputs.read("activity_payloads")),
        stream=parse_recordings(inputs.read("stream_payloads")),
        gear=parse_gear(inputs.read("gear_payloads")),
    )
    warehouse.commit()
    return warehouse.read(QUARANTINE_TABLE).drop("sync_id", "body")


def batch_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a write batch, which a strict load rejects."""
    inputs = InputFolder(spark, data_dir)
    activities = parse_activities(inputs.read("activity_payloads"), with_splits=True)
    recordings = parse_recordings(inputs.read("stream_payloads"))
    return delivery_audits.find_duplicate_keys(
        accepted(activities), accepted(recordings)
    )


def payload_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each payload field is present and whether it is loaded or dropped."""
    inputs = InputFolder(spark, data_dir)
    feeds = {
        feed: inputs.read(f"{feed}_payloads") for feed in delivery_audits.LOADED_KEYS
    }
    return delivery_audits.compute_field_coverage(**feeds)
