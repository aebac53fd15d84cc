"""End-to-end workflows: load, build, validate. Each stage commits and is idempotent, so failed runs can be retried."""

import logging
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from pacelake.functions.measures import total
from pacelake.models.catalog import Models
from pacelake.periods import CALENDAR, Period
from pacelake.plans.archives import import_activity_lists, load_track_files
from pacelake.plans.build import build_models
from pacelake.plans.ingest import LoadOptions, backfill, sync_newest
from pacelake.quality.gate import VALIDATION_TABLE, Verdict, run_gate
from pacelake.sources.activity_feed import DEFAULT_SYNC_LIMIT
from pacelake.sources.tables import InputFolder
from pacelake.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """The built models and their quality gate result. Models are not rolled back if the gate fails."""

    models: Models
    verdict: Verdict


def run_setup(
    warehouse: Warehouse,
    inputs: InputFolder,
    as_of: date,
    options: LoadOptions = LoadOptions(),
    calendar: Period = CALENDAR,
) -> RunResult:
    """Run the initial load of all payloads, then build and validate the models."""
    backfill(warehouse, inputs, options)
    return _build_and_validate(warehouse, _read_optional_zones(inputs), as_of, calendar)


def run_nightly(
    warehouse: Warehouse,
    inputs: InputFolder,
    as_of: date,
    sync_limit: int = DEFAULT_SYNC_LIMIT,
    options: LoadOptions = LoadOptions(),
    calendar: Period = CALENDAR,
) -> RunResult:
    """Run the scheduled sync of each athlete's latest activities, then build and validate the models."""
    sync_newest(warehouse, inputs, sync_limit, options)
    return _build_and_validate(warehouse, _read_optional_zones(inputs), as_of, calendar)


def run_archive_import(
    warehouse: Warehouse,
    export_files: DataFrame,
    gpx_files: DataFrame,
    fit_files: DataFrame,
    as_of: date,
    hr_zones: DataFrame | None = None,
    calendar: Period = CALENDAR,
) -> RunResult:
    """Import activities from account archives, merge their tracks into the stored samples, then build and validate."""
    now = datetime.now(UTC)
    import_activity_lists(warehouse, export_files, now)
    load_track_files(warehouse, export_files, gpx_files, fit_files, now)
    return _build_and_validate(warehouse, hr_zones, as_of, calendar)


def summarize_import(models: Models, existing_activities: DataFrame) -> DataFrame:
    """Return each athlete's total and imported runs, distance, GPS points, time in zones and peak fitness (CTL)."""
    detail_dfs = [
        existing_activities.select("activity_id", lit(True).alias("was_stored")),
        models.stg_gps_points.groupBy("activity_id").agg(count("*").alias("points")),
        models.stg_heartrate_zones.groupBy("activity_id").agg(
            F.sum("seconds_in_zone").alias("seconds")
        ),
    ]
    runs = models.run_facts
    for detail_df in detail_dfs:
        runs = runs.join(detail_df, "activity_id", "left")
    totals = runs.groupBy("athlete_id").agg(
        count("*").alias("total_runs"),
        count_if(isnull("was_stored")).alias("imported_runs"),
        total("distance_km").alias("total_distance_km"),
        total("points").alias("gps_points"),
        total("seconds").alias("zone_seconds"),
    )
    peak_ctl = models.training_load.groupBy("athlete_id").agg(
        F.max("ctl").alias("peak_ctl")
    )
    return totals.join(peak_ctl, "athlete_id", "left")


def summarize_athletes(models: Models) -> DataFrame:
    """Return each athlete's lifetime runs and distance, current training load and time in heart rate zones."""
    totals = models.run_facts.groupBy("athlete_id").agg(
        count("*").alias("total_runs"), F.sum("distance_km").alias("total_distance_km")
    )
    current_load = models.training_load.filter(
        col("date_day") == models.logged_days.end
    )
    zone_seconds = F.sum("total_seconds_in_zone").alias("zone_seconds")
    zone_totals = models.hr_zone_distribution.groupBy("athlete_id").agg(zone_seconds)
    return (
        totals.join(
            current_load.select("athlete_id", "ctl", "atl", "tsb"), "athlete_id", "left"
        )
        .join(zone_totals, "athlete_id", "left")
        .fillna(0, "zone_seconds")
    )


def _read_optional_zones(inputs: InputFolder) -> DataFrame | None:
    return inputs.read("hr_zones") if "hr_zones" in inputs else None


def _build_and_validate(
    warehouse: Warehouse, hr_zones: DataFrame | None, as_of: date, calendar: Period
) -> RunResult:
    models = build_models(warehouse, as_of, hr_zones, calendar)
    gate_result = run_gate(models)
    warehouse.replace(
        VALIDATION_TABLE,
        gate_result.report(warehouse.spark).withColumn("as_of", lit(as_of)),
    )
    warehouse.commit()
    if gate_result.passed:
        log.info("The run for %s succeeded", as_of)
    else:
        log.error(
            "The run for %s failed validation; see the table %s",
            as_of,
            VALIDATION_TABLE,
        )
    return RunResult(models, gate_result)
