"""The job that publishes the dashboard datasets, and helpers for reading them."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    lit,
)

from pacelake.dashboard import explorer, gear, home, kpis, load, overview, performance
from pacelake.dashboard.selection import Selection
from pacelake.session import run_concurrently
from pacelake.warehouse import Warehouse


class Dataset(NamedTuple):
    """A dashboard dataset. Pages filter it on the `owner` column and sort it by the `order` column."""

    page: str
    compute: Callable[[Selection], DataFrame]
    order: str = "athlete_id"
    descending: bool = False
    owner: str = "athlete_id"

    @property
    def name(self) -> str:
        return self.compute.__name__

    @property
    def table(self) -> str:
        return f"{self.page}.{self.name}"

    def display_order(self) -> Column:
        return (
            desc_nulls_first(self.order)
            if self.descending
            else asc_nulls_last(self.order)
        )


DATASETS = {
    dataset.name: dataset
    for dataset in (
        Dataset("home", home.lifetime_stats),
        Dataset("home", home.latest_run),
        Dataset("overview", kpis.kpi_period_compare, "preset"),
        Dataset("overview", overview.distance_trend_daily, "date_day"),
        Dataset("overview", overview.distance_trend_weekly, "week_start_date"),
        Dataset("overview", overview.activity_heatmap, "date_day"),
        Dataset("overview", overview.workout_distribution, "workout_type"),
        Dataset("performance", performance.pace_trend_by_range, "point_date"),
        Dataset("performance", performance.pace_heartrate_points, "date_day"),
        Dataset("performance", performance.zone_minutes, "zone", descending=True),
        Dataset(
            "performance",
            performance.cadence_by_workout,
            "avg_cadence",
            descending=True,
        ),
        Dataset("training_load", load.ramp_rate, "date_day"),
        Dataset("training_load", load.form_status, "preset"),
        Dataset("training_load", load.ramp_risk_periods, "start_date"),
        Dataset("gear", gear.gear_wear, "cumulative_distance_km", descending=True),
        Dataset("gear", gear.gear_weekly_usage, "week_start"),
        Dataset("explorer", explorer.activity_list, "list_no"),
        Dataset("explorer", explorer.split_analysis, "lap_index", owner="activity_id"),
    )
}

# Models shared by several datasets. Without a built warehouse, materialize these first to avoid recomputing them.
SHARED_MODELS = {
    "dim_gear": {},
    "fct_activities": {
        "fct_daily_training_log": {"fct_weekly_summary": {}, "training_load": {}}
    },
}


def publish_dashboard(output: Warehouse, selection: Selection) -> None:
    """Replace all datasets in one atomic commit, so readers never see a mix of old and new pages.

    The selection's models read a fixed snapshot of files and are unaffected by concurrent loads. Output files are
    sorted by the owner column, so page queries can skip most of each file.
    """

    def write(dataset: Dataset) -> None:
        output.replace(
            dataset.table,
            dataset.compute(selection).sortWithinPartitions(dataset.owner),
        )

    run_concurrently(
        output.spark, [partial(write, dataset) for dataset in DATASETS.values()]
    )
    output.commit()


def read_page_rows(
    output: Warehouse, name: str, owner_id: int, preset: str | None = None
) -> DataFrame:
    """Read a published dataset for one athlete (or one activity, for splits) in display order.

    For datasets with date presets, `preset` filters to one; if omitted, all are returned, sorted by preset first.
    """
    dataset = DATASETS[name]
    df = output.read(dataset.table).filter(col(dataset.owner) == owner_id)
    if "preset" not in df.columns:
        return df.orderBy(dataset.display_order())
    return (df.filter(col("preset") == preset) if preset else df).orderBy(
        "preset", dataset.display_order()
    )


def summarize_publication(output: Warehouse) -> DataFrame:
    """Return one row per published dataset with its row count and distinct athlete count."""

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        athlete_count = (
            count_distinct("athlete_id")
            if dataset.owner == "athlete_id"
            else lit(None).cast("long")
        )
        return output.read(dataset.table).agg(
            lit(dataset.page).alias("page"),
            lit(dataset.name).alias("dataset"),
            count("*").alias("row_count"),
            athlete_count.alias("athlete_count"),
        )

    return reduce(DataFrame.union, map(summarize_dataset, DATASETS.values()))
