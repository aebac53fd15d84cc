"""Streaming job that emits alerts when gear reaches its warning and replacement thresholds."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pacelake.functions.labels import GEAR_LIFE_KM, REPLACE_PERCENT, WARNING_PERCENT
from pacelake.functions.measures import round_float_noise
from pacelake.models.silver import stg_activities
from pacelake.operators.groups import top_n_per_group, with_running_total
from pacelake.partitioning import BY_GEAR
from pacelake.session import cached
from pacelake.streaming.runner import start_stream
from pacelake.warehouse import Warehouse

GEAR_ALERTS_TABLE = "live.gear_alerts"
EARLY_RUNS_TABLE = "state.early_gear_runs"
PENDING_THRESHOLDS_TABLE = "state.marks_without_gear"

_THRESHOLD_KEYS = ["gear_id", "mark_percent"]
_RUN_ORDER = ["ingested_at", "activity_id"]
# A run that starts beyond this cumulative distance cannot cross a threshold. The extra kilometre allows for rounding.
_STATE_RETENTION_KM = GEAR_LIFE_KM * REPLACE_PERCENT / 100 + 1


def keep_gear_alerts(
    warehouse: Warehouse,
    raw_activities: DataFrame,
    read_gear: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per gear and threshold, identifying the first run to reach it in ingestion order.

    A late run can only move a crossing earlier, so state retains only the runs up to the last threshold. Crossings
    for unknown gear stay pending and are rechecked against the gear table on startup and after every micro-batch.
    """
    runs = stg_activities(raw_activities).select("gear_id", *_RUN_ORDER, "distance_km")
    runs_with_totals = runs.withColumn("total_km", col("distance_km"))
    crossings = _find_threshold_crossings(runs_with_totals)
    table_dfs = {
        EARLY_RUNS_TABLE: runs_with_totals,
        PENDING_THRESHOLDS_TABLE: crossings,
        GEAR_ALERTS_TABLE: _build_alerts(crossings, read_gear()),
    }
    if PENDING_THRESHOLDS_TABLE in warehouse:
        _emit_pending_alerts(warehouse, read_gear())
    tables = {table: (df.schema, BY_GEAR) for table, df in table_dfs.items()}
    return start_stream(
        warehouse,
        "gear_alerts",
        runs,
        partial(_apply_batch, read_gear),
        tables,
        interval,
    )


def _apply_batch(
    read_gear: Callable[[], DataFrame], warehouse: Warehouse, arrived: DataFrame
) -> None:
    gear_ids = arrived.select("gear_id").distinct()
    combined_runs = (
        warehouse.lookup(EARLY_RUNS_TABLE, gear_ids)
        .drop("total_km")
        .unionByName(arrived)
    )
    deduplicated_runs = top_n_per_group(
        combined_runs, ["gear_id", "activity_id"], ["ingested_at"]
    )
    runs_with_totals = with_running_total(
        deduplicated_runs, "total_km", col("distance_km"), ["gear_id"], _RUN_ORDER
    )
    warehouse.replace_groups(
        EARLY_RUNS_TABLE,
        gear_ids,
        runs_with_totals.filter(
            col("total_km") - col("distance_km") < _STATE_RETENTION_KM
        ),
    )
    warehouse.upsert(
        PENDING_THRESHOLDS_TABLE,
        _find_threshold_crossings(warehouse.lookup(EARLY_RUNS_TABLE, gear_ids)),
        _THRESHOLD_KEYS,
    )
    _emit_pending_alerts(warehouse, read_gear())


def _emit_pending_alerts(warehouse: Warehouse, raw_gear: DataFrame) -> None:
    """Move pending threshold crossings for known gear to the alerts table."""
    pending = warehouse.read(PENDING_THRESHOLDS_TABLE)
    with cached(_build_alerts(pending, raw_gear)) as alerts:
        warehouse.upsert(GEAR_ALERTS_TABLE, alerts, _THRESHOLD_KEYS)
        warehouse.replace_groups(
            PENDING_THRESHOLDS_TABLE, alerts.select(*_THRESHOLD_KEYS), pending.limit(0)
        )


def _find_threshold_crossings(runs_with_totals: DataFrame) -> DataFrame:
    total_km = round_float_noise(col("total_km"))
    run = struct(
        col("ingested_at").alias("reached_at"),
        "activity_id",
        total_km.alias("total_km"),
    )
    return (
        runs_with_totals.withColumn(
            "mark_percent", explode(lit([WARNING_PERCENT, REPLACE_PERCENT]))
        )
        .filter(total_km >= GEAR_LIFE_KM * col("mark_percent") / 100)
        .groupBy(*_THRESHOLD_KEYS)
        .agg(F.min(run).alias("run"))
        .select(*_THRESHOLD_KEYS, "run.*")
    )


def _build_alerts(crossings: DataFrame, raw_gear: DataFrame) -> DataFrame:
    enriched = crossings.join(
        raw_gear.withColumnRenamed("name", "gear_name"), "gear_id"
    )
    return enriched.select(
        *_THRESHOLD_KEYS,
        "athlete_id",
        "gear_name",
        "activity_id",
        "reached_at",
        "total_km"
    )
