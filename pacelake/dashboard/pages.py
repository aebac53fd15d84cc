"""Build the panels for a page request, choosing layouts by date range length and numbering rows in display order.

Every panel has its dataset's columns plus `preset`, `shape` and `position` (1-based per athlete and date range).
The same code serves a single request and a batch covering all athletes and presets.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from pacelake.dashboard import explorer, overview, performance
from pacelake.dashboard.selection import Selection
from pacelake.functions.measures import round_float_noise
from pacelake.operators.groups import with_running_total
from pacelake.operators.series import join_matching_periods
from pacelake.periods import Period, span

# Maximum range lengths, in days, for the daily distance trend and the heat map's strip layout.
MAX_DAILY_TREND_DAYS = 32
MAX_STRIP_DAYS = 8

# Candidate item and value columns for each panel. Which ones are present depends on the panel's shape.
PANEL_SUMMARY_COLUMNS = {
    "distance": (["date_day", "week_start_date"], ["rolling_7d", "rolling_4w"]),
    "heatmap": (["date_day"], ["distance_km"]),
    "pace": (["point_date"], ["weekly_pace"]),
    "zones": (["zone"], ["total_minutes"]),
    "cadence": (["workout_type"], ["avg_cadence"]),
    "activities": (["activity_id"], ["distance_km"]),
    "splits": (["lap_index"], ["pace_min_per_km"]),
}
_REQUEST_KEYS = ["athlete_id", "preset"]
_PERIOD_COLUMNS = ["period_start", "period_end", "previous_start"]


def read_page(
    selection: Selection, athlete_id: int, activity_id: int | None = None
) -> dict[str, DataFrame]:
    """Return one athlete's panels for the selected date range (default: 30 days), each sorted in display order."""
    athlete_selection = replace(
        selection,
        models=selection.models.of_athlete(athlete_id),
        period=selection.date_range("30 days"),
    )
    return {
        name: panel.orderBy("position")
        for name, panel in build_panels(athlete_selection, activity_id).items()
    }


def build_panels(
    selection: Selection, activity_id: int | None = None
) -> dict[str, DataFrame]:
    """Build panels for all athletes and ranges, keyed by name. Splits cover one listed activity (default: the first)."""
    periods = selection.date_ranges()
    build_daily = _make_dataset_builder(
        selection, "daily", overview.distance_trend_daily, "date_day"
    )
    build_weekly = _make_dataset_builder(
        selection, "weekly", overview.distance_trend_weekly, "week_start_date"
    )
    build_strip = _make_dataset_builder(
        selection, "strip", overview.activity_week_strip, "date_day"
    )
    build_calendar = _make_dataset_builder(
        selection, "calendar", overview.calendar_cells, "date_day"
    )
    daily_presets = [
        period.name
        for period in periods
        if period.length <= performance.MAX_DAILY_RANGE_DAYS
    ]
    pace_shape = when(col("preset").isin(daily_presets), "daily").otherwise("weekly")
    # All ranges share an end date, so a run has the same position in every range that includes it.
    runs = explorer.activity_list(replace(selection, period=span(periods)))
    listed_runs = (
        join_matching_periods(runs, periods)
        .drop(*_PERIOD_COLUMNS)
        .withColumn("position", col("list_no"))
    )
    is_selected = (
        col("list_no") == 1
        if activity_id is None
        else col("activity_id") == activity_id
    )
    cadence_desc = round_float_noise(col("avg_cadence")).desc()
    fixed_layout_panels = {
        "zones": _with_row_number(performance.zone_minutes(selection), desc("zone")),
        "cadence": _with_row_number(
            performance.cadence_by_workout(selection), cadence_desc, "workout_type"
        ),
        "activities": listed_runs,
        "splits": _build_splits_panel(
            selection,
            listed_runs.filter(is_selected).select(*_REQUEST_KEYS, "activity_id"),
        ),
    }
    return {
        "distance": _build_by_period_length(
            periods, MAX_DAILY_TREND_DAYS, build_daily, build_weekly
        ),
        "heatmap": _build_by_period_length(
            periods, MAX_STRIP_DAYS, build_strip, build_calendar
        ),
        "pace": _with_row_number(
            performance.pace_trend_by_range(selection), "point_date"
        ).withColumn("shape", pace_shape),
        **{
            name: panel.withColumn("shape", lit(None).cast("string"))
            for name, panel in fixed_layout_panels.items()
        },
    }


def summarize_panels(panels_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels into one DataFrame with each item's identifier (as a string) and main value."""

    def summarize_panel(name: str, panel: DataFrame) -> DataFrame:
        item, value = (
            coalesce(*(column for column in candidates if column in panel.columns))
            for candidates in PANEL_SUMMARY_COLUMNS[name]
        )
        metadata_columns = [
            lit(name).alias("panel"),
            col("position").cast("int"),
            "shape",
        ]
        return panel.select(
            *_REQUEST_KEYS,
            *metadata_columns,
            item.cast("string").alias("item"),
            value.alias("value")
        )

    return reduce(
        DataFrame.union,
        (summarize_panel(name, panel) for name, panel in panels_by_name.items()),
    )


_DatasetBuilder = Callable[[list[Period]], DataFrame]


def _make_dataset_builder(
    selection: Selection,
    shape: str,
    dataset_fn: Callable[[Selection], DataFrame],
    date_column: str,
) -> _DatasetBuilder:
    """Return a builder that computes a dataset once over the span of its periods, then joins rows to each period."""

    def build_dataset(periods: list[Period]) -> DataFrame:
        df = join_matching_periods(
            dataset_fn(replace(selection, period=span(periods))), periods, date_column
        ).drop(*_PERIOD_COLUMNS)
        return _with_row_number(df, date_column).withColumn("shape", lit(shape))

    return build_dataset


def _build_by_period_length(
    periods: list[Period],
    max_short_days: int,
    build_short: _DatasetBuilder,
    build_long: _DatasetBuilder,
) -> DataFrame:
    periods_by_builder = {}
    for period in periods:
        periods_by_builder.setdefault(
            build_short if period.length <= max_short_days else build_long, []
        ).append(period)
    datasets = (
        builder(builder_periods)
        for builder, builder_periods in periods_by_builder.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), datasets)


def _with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `position` per request. Intended for panels with small window partitions: days, weeks, zones or workout types."""
    return df.withColumn(
        "position",
        row_number().over(Window.partitionBy(*_REQUEST_KEYS).orderBy(*order_by)),
    )


def _build_splits_panel(
    selection: Selection, selected_activities: DataFrame
) -> DataFrame:
    laps = explorer.analyze_splits(
        selection.models.stg_splits.join(selected_activities, "activity_id", "semi")
    )
    return with_running_total(
        laps, "position", lit(1), ["activity_id"], ["lap_index"]
    ).join(selected_activities, "activity_id")
