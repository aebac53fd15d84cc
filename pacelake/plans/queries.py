"""Predefined queries that run a batch job on a data directory and return its output.

Each query writes to a new warehouse in the session's shared directory and never modifies the data directory.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pacelake.dashboard.selection import Selection
from pacelake.models.catalog import Models
from pacelake.models.views import run_statement
from pacelake.periods import CALENDAR, STORED_AS_OF, SYNCED_AS_OF, get_date_presets
from pacelake.plans import archives, bronze, build, ingest, publish, workflows
from pacelake.plans.load_refresh import (
    apply_edits,
    read_load_with_actions,
    refresh_training_load,
)
from pacelake.schemas import BRONZE_KEYS
from pacelake.session import cached
from pacelake.sources.activity_feed import parse_activities
from pacelake.sources.deliveries import accepted
from pacelake.sources.gear_feed import parse_gear
from pacelake.sources.tables import InputFolder, limit_document_batch_size
from pacelake.warehouse import Warehouse

_LOAD_SUMMARY_COLUMNS = ["gear_name", "lap_count", "sample_count"]
_UPLOAD_COLUMNS = ["athlete_id", "uploaded_at", "file_name"]
_ARCHIVE_TABLES = ("export_files", "gpx_files", "fit_files")

# Each athlete's latest form (TSB), with run and lap totals filtered by date range, sport and workout type.
MATCHING_RUNS_SQL = """
    WITH form AS (
        SELECT athlete_id, count(*) AS load_days, max_by(tsb, date_day) AS tsb
        FROM metrics.training_load
        GROUP BY athlete_id
    ), runs AS (
        SELECT activity_id, athlete_id, distance_km, avg_pace_min_per_km, count(lap_index) AS laps
        FROM gold.fct_activities LEFT JOIN silver.stg_splits USING (activity_id)
        WHERE date_day BETWEEN :first_day AND :last_day
          AND array_contains(:sports, sport_type) AND array_contains(:workout_types, workout_type)
        GROUP BY ALL
    ), totals AS (
        SELECT athlete_id, count(*) AS runs, sum(distance_km) AS km, sum(laps) AS laps,
               avg(avg_pace_min_per_km) AS avg_pace
        FROM runs
        GROUP BY athlete_id
    )
    SELECT :last_day AS as_of, athlete_id, load_days, tsb, zeroifnull(runs) AS run_count,
           zeroifnull(km) AS distance_km, zeroifnull(laps) AS lap_count, avg_pace
    FROM form LEFT JOIN totals USING (athlete_id)
"""


def api_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all payloads into empty bronze tables and return one row per stored activity."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "backfill")
    ingest.backfill(warehouse, inputs)
    columns = [
        "name",
        "sport_type",
        "start_date",
        "distance",
        "moving_time",
        "gear_id",
        "ingested_at",
    ]
    return ingest.summarize_loaded_activities(warehouse).select(
        "activity_id", "athlete_id", *columns, *_LOAD_SUMMARY_COLUMNS
    )


def daily_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each athlete's five latest activities and return one row per selected activity."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "sync", *BRONZE_KEYS)
    latest = ingest.sync_newest(warehouse, inputs)
    synced = ingest.summarize_loaded_activities(
        warehouse, latest.select("activity_id")
    ).join(latest, "activity_id")
    columns = ["name", "start_date", "distance", "gear_id"]
    return synced.select(
        "activity_id", "athlete_id", *columns, "action", *_LOAD_SUMMARY_COLUMNS
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    after: datetime | None = datetime(2026, 4, 1, tzinfo=UTC),
    before: datetime | None = datetime(2027, 5, 20, tzinfo=UTC),
) -> DataFrame:
    """Backfill missing activities in a date range and return the stored row for each source activity in that range."""
    warehouse, inputs = _create_warehouse(
        spark, data_dir, "fill-range", "raw_activities"
    )
    in_range = ingest.fill_date_range(warehouse, inputs, after, before)
    stored = in_range.join(
        bronze.read_table(warehouse, "raw_activities"), "activity_id"
    )
    columns = [
        "name",
        "sport_type",
        "start_date",
        "distance",
        "moving_time",
        "ingested_at",
    ]
    return stored.select("activity_id", "inserted", "athlete_id", *columns)


def upsert_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all activity payloads and return the table. Each sync run overwrites only the columns it provides."""
    activities = accepted(
        parse_activities(InputFolder(spark, data_dir).read("activity_payloads"))
    )
    return _build_patched_table(
        spark, data_dir, "raw_activities", activities, bronze.sync_run_patches
    )


def upsert_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all stream payloads and return the table. Each payload overwrites only the series it provides."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "upsert", "raw_streams")
    ingest.merge_recordings(warehouse, inputs)
    return bronze.read_table(warehouse, "raw_streams")


def upsert_stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all stream payloads, including positions and speeds, and return the table."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "upsert", "raw_streams")
    ingest.merge_recordings(warehouse, inputs, ingest.LoadOptions(positions=True))
    return bronze.read_table(warehouse, "raw_streams")


def upsert_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all splits and return the lap table. Each payload overwrites only the measures it provides."""
    activities = accepted(
        parse_activities(
            InputFolder(spark, data_dir).read("activity_payloads"), with_splits=True
        )
    )
    return _build_patched_table(
        spark, data_dir, "raw_laps", activities, bronze.lap_patches
    )


def upsert_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all gear payloads and return the table. Each payload overwrites only the fields it provides."""
    gear = accepted(parse_gear(InputFolder(spark, data_dir).read("gear_payloads")))
    return _build_patched_table(spark, data_dir, "raw_gear", gear, bronze.gear_patches)


def export_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the activity CSVs from all archives into one typed table."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "parse-csv")
    return archives.parse_files(warehouse, "csv", inputs.read("export_files")).drop(
        "uploaded_at"
    )


def gpx_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all GPX files into track points with heart rate and cadence."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "parse-gpx")
    return archives.parse_files(warehouse, "gpx", inputs.read("gpx_files")).drop(
        *_UPLOAD_COLUMNS
    )


def fit_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all FIT files into sensor records."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "parse-fit")
    return archives.parse_files(warehouse, "fit", inputs.read("fit_files")).drop(
        *_UPLOAD_COLUMNS
    )


def bulk_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert activities that exist only in the archives and return one row per inserted activity."""
    warehouse, inputs = _create_warehouse(
        spark, data_dir, "import-lists", "raw_activities", "raw_gear"
    )
    inserted = archives.import_activity_lists(warehouse, inputs.read("export_files"))
    return inserted.drop(
        "average_speed",
        "max_speed",
        "max_heartrate",
        "start_latlng",
        "map_polyline",
        "ingested_at",
    )


def track_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' GPX and FIT files and return the resulting activity samples."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "load-tracks")
    archives.load_track_files(warehouse, *map(inputs.read, _ARCHIVE_TABLES))
    return bronze.read_table(warehouse, "raw_streams").drop("ingested_at")


def track_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status of each GPX and FIT file, with counts of points, samples and dropped points."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "report-tracks")
    return archives.report_track_files(
        warehouse, *map(inputs.read, _ARCHIVE_TABLES)
    ).drop("uploaded_at", "started_at")


def fit_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge device records into the stored samples and return all samples for the affected activities."""
    warehouse, inputs = _create_warehouse(
        spark, data_dir, "load-records", "raw_streams"
    )
    records = inputs.read("fit_records")
    archives.load_device_records(warehouse, records)
    activity_ids = records.dropna(subset="recorded_at").select("activity_id")
    return bronze.read_table(warehouse, "raw_streams", activity_ids).drop("ingested_at")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all thirteen models from the bronze tables and return one row per model with its control total."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "build", *BRONZE_KEYS)
    return build.summarize_build(
        build.build_models(warehouse, STORED_AS_OF, inputs.read("hr_zones"))
    )


def warehouse_sql_read(
    spark: SparkSession, data_dir: str, previous_as_of: date = date(2027, 5, 12)
) -> DataFrame:
    """Build the same warehouse twice, querying each athlete's high-intensity runs with SQL after each build."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "sql-read", *BRONZE_KEYS)

    def build_and_query(as_of: date) -> DataFrame:
        build.build_models(warehouse, as_of, inputs.read("hr_zones"))
        date_params = {
            "first_day": get_date_presets(as_of)["30 days"].start,
            "last_day": as_of,
        }
        type_params = {
            "sports": ["Run"],
            "workout_types": ["Tempo", "Intervals", "Race"],
        }
        return run_statement(spark, MATCHING_RUNS_SQL, date_params | type_params)

    # Table names are resolved when a statement is submitted, so each result stays pinned to its own build.
    return build_and_query(previous_as_of).union(build_and_query(STORED_AS_OF))


def training_load_incremental(
    spark: SparkSession,
    data_dir: str,
    previous_as_of: date = date(2027, 5, 12),
    previous_run_at: datetime = datetime(2027, 5, 13, 12, tzinfo=UTC),
) -> DataFrame:
    """Seed the training load as of a previous run, refresh it incrementally and return the affected rows."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "refresh-load")
    activities = inputs.read("raw_activities")
    previous_activities = activities.filter(col("ingested_at") < previous_run_at)
    refresh_training_load(
        warehouse, previous_activities, CALENDAR.until(previous_as_of)
    )
    return refresh_training_load(warehouse, activities, CALENDAR.until(STORED_AS_OF))


def training_load_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the training load and apply activity edits. Return all current and deleted rows, each with its action."""
    warehouse, inputs = _create_warehouse(
        spark, data_dir, "edit-load", "raw_activities"
    )
    period = CALENDAR.until(STORED_AS_OF)
    refresh_training_load(warehouse, inputs.read("raw_activities"), period)
    return read_load_with_actions(
        warehouse, apply_edits(warehouse, inputs.read("activity_edits"), period)
    )


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eighteen dashboard datasets and return one row per dataset."""
    output = Warehouse.scratch(spark, "dashboard")
    models = Models.over_folder(spark, data_dir)
    build.store_models(models, output, publish.SHARED_MODELS)
    publish.publish_dashboard(output, Selection(models))
    return publish.summarize_publication(output)


def backfill_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse from payloads only and return its weekly summary with the quality gate status."""
    models, gate_result = workflows.run_setup(
        *_create_warehouse(spark, data_dir, "setup"), SYNCED_AS_OF
    )
    return models.fct_weekly_summary.withColumn("gate_passed", lit(gate_result.passed))


def nightly_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, rebuild and validate the stored tables. Return one row per athlete with the quality gate status."""
    models, gate_result = workflows.run_nightly(
        *_create_warehouse(spark, data_dir, "nightly", *BRONZE_KEYS), SYNCED_AS_OF
    )
    return workflows.summarize_athletes(models).withColumn(
        "gate_passed", lit(gate_result.passed)
    )


def archive_import_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import account archives, rebuild and validate. Return one row per athlete with the quality gate status."""
    warehouse, inputs = _create_warehouse(spark, data_dir, "import", *BRONZE_KEYS)
    files = map(inputs.read, _ARCHIVE_TABLES)
    models, gate_result = workflows.run_archive_import(
        warehouse, *files, SYNCED_AS_OF, inputs.read("hr_zones")
    )
    summary = workflows.summarize_import(models, inputs.read("raw_activities"))
    return summary.withColumn("gate_passed", lit(gate_result.passed))


def _create_warehouse(
    spark: SparkSession, data_dir: str, job: str, *seed_tables: str
) -> tuple[Warehouse, InputFolder]:
    """Create a scratch warehouse seeded with the given tables from the data directory."""
    warehouse = Warehouse.scratch(spark, job)
    inputs = InputFolder(spark, data_dir)
    bronze.adopt_tables(warehouse, inputs, seed_tables)
    warehouse.commit()
    return warehouse, inputs


def _build_patched_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    payloads: DataFrame,
    build_patches: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    warehouse, _ = _create_warehouse(spark, data_dir, "upsert", table)
    with limit_document_batch_size(spark), cached(payloads):
        bronze.apply_patches(warehouse, table, payloads, build_patches)
    warehouse.commit()
    return bronze.read_table(warehouse, table)
