"""The job that rebuilds all models from the bronze tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pacelake.models.catalog import LAYER_BY_TABLE, Models, get_table_name
from pacelake.models.views import attach_warehouse
from pacelake.models.zones import DEFAULT_ZONES
from pacelake.periods import CALENDAR, Period
from pacelake.plans import bronze
from pacelake.schemas import TABLE_SCHEMAS, to_ddl
from pacelake.session import run_concurrently, create_local_df
from pacelake.warehouse import Warehouse

# Dependency tree: each table maps to the downstream tables that must be built after it.
BUILD_ORDER = {
    "dim_date": {},
    "dim_gear": {},
    "fct_activities": {
        "hr_zone_distribution": {},
        "fct_daily_training_log": {
            "fct_weekly_summary": {"pace_trend": {}},
            "fct_monthly_volume": {},
            "training_load": {},
        },
    },
}

# The control total column of each model, if any, used for reconciliation with other models.
CONTROL_COLUMNS = {
    "stg_activities": "distance_km",
    "stg_gps_points": None,
    "stg_heartrate_zones": "seconds_in_zone",
    "stg_splits": "lap_distance_km",
    "dim_date": None,
    "dim_gear": "cumulative_distance_km",
    "fct_activities": "distance_km",
    "fct_daily_training_log": "total_distance_km",
    "fct_weekly_summary": "total_distance_km",
    "fct_monthly_volume": "total_distance_km",
    "training_load": "daily_distance",
    "pace_trend": None,
    "hr_zone_distribution": "total_seconds_in_zone",
}


class BuildValidationError(RuntimeError):
    """Raised when a newly built model fails validation. The previous build stays in place."""


def build_models(
    warehouse: Warehouse,
    as_of: date,
    hr_zones: DataFrame | None = None,
    calendar: Period = CALENDAR,
) -> Models:
    """Replace all gold and metrics tables in one commit, then point the models' SQL views at the new build.

    If `hr_zones` is omitted, keep the previous build's zones, or load the defaults if there are none.
    """
    bronze.create_tables(warehouse)
    _load_zones(warehouse, hr_zones)
    models = Models.over_bronze(warehouse, as_of, calendar)
    store_models(models, warehouse, BUILD_ORDER)
    if not models.fct_activities.filter(col("distance_km") < 0).isEmpty():
        raise BuildValidationError("fct_activities has a negative distance")
    warehouse.commit()
    attach_warehouse(warehouse)
    return models


def summarize_build(models: Models) -> DataFrame:
    """Return one row per model with its row count and control total."""
    summaries = [
        models[name].agg(
            lit(LAYER_BY_TABLE[name]).alias("layer"),
            lit(name).alias("model"),
            count("*").alias("row_count"),
            (F.sum(column) if column else lit(None))
            .cast("double")
            .alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.union, summaries)


def store_models(
    models: Models, warehouse: Warehouse, dependency_tree: dict[str, dict]
) -> None:
    """Materialize a dependency tree such as BUILD_ORDER, writing each model as soon as its parent is written."""

    def store_with_dependents(name: str) -> None:
        models.store(name, warehouse)
        store_models(models, warehouse, dependency_tree[name])

    run_concurrently(
        warehouse.spark,
        [partial(store_with_dependents, name) for name in dependency_tree],
    )


def _load_zones(warehouse: Warehouse, hr_zones: DataFrame | None) -> None:
    table = get_table_name("hr_zones")
    if hr_zones is not None:
        warehouse.replace(table, hr_zones)
    elif table not in warehouse:
        warehouse.replace(
            table,
            create_local_df(
                warehouse.spark, DEFAULT_ZONES, to_ddl(TABLE_SCHEMAS["hr_zones"])
            ),
        )
