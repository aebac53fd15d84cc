"""Jobs that incrementally refresh the training load table.

A state table tracks each valid run's contribution. Comparing it with an activity's new row identifies the changed
days for each athlete, including when a run has moved to another date or athlete, or has become invalid.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_sub,
    desc,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from pacelake.models.catalog import get_table_name
from pacelake.models.gold import fct_daily_training_log, run_facts
from pacelake.models.metrics import FITNESS_DAYS, training_load, with_training_load
from pacelake.models.silver import stg_activities
from pacelake.operators.groups import top_n_per_group, join_skewed
from pacelake.operators.series import (
    day_in_period_or_null,
    fill_missing_days,
    trailing_window,
)
from pacelake.partitioning import BY_ACTIVITY, BY_DAY
from pacelake.periods import Period
from pacelake.plans import bronze
from pacelake.session import cached, run_concurrently
from pacelake.warehouse import Warehouse

TRAINING_LOAD_TABLE = get_table_name("training_load")
LAST_REFRESH_TABLE = "reports.last_load_refresh"
LOAD_CONTRIBUTIONS_TABLE = "state.load_contributions"
LATEST_EDITS_TABLE = "state.latest_edits"

_KEYS = ["athlete_id", "date_day"]
_MEASURES = ["daily_distance", "ctl", "atl", "tsb"]
_MISSING_DAY_DEFAULTS = {"daily_distance": 0.0, "has_changed": False}


def refresh_training_load(
    warehouse: Warehouse,
    raw_activities: DataFrame,
    days: Period,
    edited: DataFrame | None = None,
) -> DataFrame:
    """Extend the table to the end of `days`, and recompute the six weeks after each day whose runs have changed.

    Only `raw_activities` ingested since the last refresh are read; `edited` supplies the new rows of any others that
    have changed. The date range and ingestion watermark are stored in the table's notes and committed with its rows.
    Falls back to a full refresh if the table is missing, has an incompatible date range or was written by a full build.

    Returns the affected rows, each with its `action`: `insert`, `update`, or `delete` for athletes without valid runs.
    """
    metadata = warehouse.notes(TRAINING_LOAD_TABLE)
    watermark = timestamp_micros(lit(metadata.get("ingested_micros")).cast("long"))
    stored_days = (
        Period.parse(metadata["days"])
        if metadata.get("ingested_micros") is not None
        else None
    )
    if (
        stored_days
        and stored_days.length
        and stored_days.start == days.start
        and stored_days.end <= days.end
    ):
        new_activities = raw_activities.filter(col("ingested_at") > watermark)
        with cached(
            new_activities if edited is None else new_activities.unionByName(edited)
        ) as arrived:
            changes = _catch_up(warehouse, arrived, days, stored_days)
    else:
        new_activities = raw_activities
        watermark = lit(None)
        changes = _run_full_refresh(warehouse, raw_activities, days)
    new_watermark = new_activities.agg(
        unix_micros(greatest(F.max("ingested_at"), watermark))
    ).first()[0]
    warehouse.annotate(
        TRAINING_LOAD_TABLE, days=str(days), ingested_micros=new_watermark
    )
    warehouse.commit()
    return changes


def apply_edits(warehouse: Warehouse, edits: DataFrame, days: Period) -> DataFrame:
    """Upsert each activity's latest edit into bronze and refresh the training load in one commit.

    Edits may arrive out of order and across several calls, since the latest edit per activity is persisted.
    """

    def keep_latest(existing: DataFrame) -> DataFrame:
        return top_n_per_group(
            existing.unionByName(edits),
            ["activity_id"],
            [desc("ingested_at"), desc("edit_id")],
        )

    bronze.create_tables(warehouse)
    warehouse.create(LATEST_EDITS_TABLE, edits.schema, BY_ACTIVITY)
    warehouse.merge(LATEST_EDITS_TABLE, edits, ["activity_id"], keep_latest)
    edited = warehouse.lookup(
        LATEST_EDITS_TABLE, edits.select("activity_id", "edit_id")
    ).drop("edit_id")
    warehouse.upsert(get_table_name("raw_activities"), edited, ["activity_id"])
    return refresh_training_load(
        warehouse, bronze.read_table(warehouse, "raw_activities"), days, edited
    )


def read_load_with_actions(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return the training load table plus deleted rows, each with its refresh `action` (`keep` if unaffected)."""
    joined = warehouse.read(TRAINING_LOAD_TABLE).join(
        changes.select(*_KEYS, "action"), _KEYS, "full"
    )
    return joined.fillna("keep", "action").select(*_KEYS, "action", *_MEASURES)


def _compute_contributions(raw_activities: DataFrame, days: Period) -> DataFrame:
    """Return one row per valid run. Undated runs and those before `days` add no distance but retain their athlete."""
    contributes = col("date_day") >= days.start
    contribution_cols = [
        when(contributes, col(name)).alias(name) for name in ("date_day", "distance_km")
    ]
    return run_facts(stg_activities(raw_activities)).select(
        "activity_id", "athlete_id", *contribution_cols
    )


def _run_full_refresh(
    warehouse: Warehouse, raw_activities: DataFrame, days: Period
) -> DataFrame:
    daily_log = fct_daily_training_log(run_facts(stg_activities(raw_activities)), days)
    steps = [
        lambda: warehouse.replace(
            TRAINING_LOAD_TABLE, training_load(daily_log), BY_DAY
        ),
        lambda: warehouse.replace(
            LOAD_CONTRIBUTIONS_TABLE,
            _compute_contributions(raw_activities, days),
            BY_ACTIVITY,
        ),
    ]
    rebuilt, _ = run_concurrently(warehouse.spark, steps)
    return rebuilt.select(*_KEYS, lit("insert").alias("action"), *_MEASURES)


def _catch_up(
    warehouse: Warehouse, arrived: DataFrame, days: Period, stored_days: Period
) -> DataFrame:
    activity_ids = arrived.select("activity_id")
    before = warehouse.lookup(LOAD_CONTRIBUTIONS_TABLE, activity_ids)
    after = _compute_contributions(arrived, days).distinct()
    changed_days = (
        before.unionByName(after)
        .groupBy(*after.columns)
        .count()
        .filter("count = 1")
        .select(*_KEYS)
    )
    warehouse.replace_groups(LOAD_CONTRIBUTIONS_TABLE, activity_ids, after)
    with cached(changed_days):
        run_days = _read_run_days(warehouse, changed_days, days, stored_days)
        changes = warehouse.replace(
            LAST_REFRESH_TABLE, _recompute_affected_rows(run_days, days, stored_days)
        )
    warehouse.replace_groups(
        TRAINING_LOAD_TABLE,
        changes.select(*_KEYS),
        changes.filter("action != 'delete'"),
    )
    return changes


def _read_run_days(
    warehouse: Warehouse, changed_days: DataFrame, days: Period, stored_days: Period
) -> DataFrame:
    """Read all run days for athletes with changes, plus every athlete's six-week lookback needed for the new days."""
    runs = warehouse.read(LOAD_CONTRIBUTIONS_TABLE)
    day = col("date_day")
    is_recent = day > stored_days.end - timedelta(days=FITNESS_DAYS)
    affected_athletes = changed_days.select("athlete_id").distinct()
    parts = [
        runs.filter(is_recent),
        join_skewed(
            runs.filter(~is_recent | day.isNull()),
            affected_athletes,
            ["athlete_id"],
            "semi",
        ),
        changed_days.withColumn("has_changed", lit(True)),
        warehouse.read(TRAINING_LOAD_TABLE)
        .filter(day == stored_days.end)
        .select(*_KEYS, lit(True).alias("is_stored")),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
        .groupBy("athlete_id", day_in_period_or_null(days))
        .agg(
            F.sum("distance_km").alias("daily_distance"),
            (count("activity_id") > 0).alias("has_run"),
            (count("has_changed") > 0).alias("has_changed"),
            (count("is_stored") > 0).alias("is_stored"),
        )
    )


def _recompute_affected_rows(
    run_days: DataFrame, days: Period, stored_days: Period
) -> DataFrame:
    """Recompute affected rows, gap-filling only from six weeks before each athlete's first changed or missing day."""
    window = Window.partitionBy("athlete_id")
    day = col("date_day")
    athlete_exists = bool_or("is_stored").over(window)
    is_deleted = bool_or("has_changed").over(window) & ~bool_or("has_run").over(window)
    first_missing = when(athlete_exists, stored_days.end + timedelta(days=1)).otherwise(
        days.start
    )
    first_changed = when(is_deleted, days.start).otherwise(
        F.min(when(col("has_changed"), day)).over(window)
    )
    first_needed = greatest(
        date_sub(least(first_missing, first_changed), FITNESS_DAYS - 1), lit(days.start)
    )
    flagged = run_days.withColumns(
        {
            "is_lost": is_deleted,
            "first_missing": first_missing,
            "first_needed": first_needed,
        }
    )
    filled = fill_missing_days(
        flagged, ["athlete_id"], col("first_needed"), days.end, _MISSING_DAY_DEFAULTS
    )

    is_deleted, is_missing = col("is_lost"), day >= col("first_missing")
    is_stale = bool_or("has_changed").over(trailing_window(FITNESS_DAYS, "date_day"))
    action = (
        when(is_deleted, when(~is_missing, "delete"))
        .when(is_missing, "insert")
        .when(is_stale, "update")
    )
    measures = [when(~is_deleted, col(name)).alias(name) for name in _MEASURES]
    return (
        with_training_load(filled)
        .select(*_KEYS, action.alias("action"), *measures)
        .dropna(subset="action")
    )
