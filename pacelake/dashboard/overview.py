"""Overview page datasets: distance trends, the activity heat map and the workout type distribution."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    date_format,
    max_by,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from pacelake.dashboard.selection import Selection
from pacelake.functions.dates import start_of_week
from pacelake.functions.text import concat_distinct, round_half_up, pace_text
from pacelake.operators.series import (
    fill_missing_days,
    join_matching_periods,
    trailing_window,
)
from pacelake.periods import Period, span
from pacelake.session import create_local_df

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
VISIBLE_WEEKS = 16

_EMPTY_CELL = {
    "distance_km": 0.0,
    "workout_types": "None",
    "avg_pace": None,
    "pace_text": "N/A",
}
_LAYOUT_SCHEMA = "date_day date, week_label string, week_index int, month_label string, starts_month boolean, is_visible boolean"


def distance_trend_daily(selection: Selection) -> DataFrame:
    """Return daily distance with a 7-day rolling mean whose lookback includes days before the range."""
    period = selection.date_range("30 days")
    day = col("date_day")
    daily_log = selection.models.log_during(period.reaching_back(6))
    return _with_mean(daily_log, "date_day", 7, "rolling_7d").filter(
        day >= period.start
    )


def distance_trend_weekly(selection: Selection) -> DataFrame:
    """Return distance for weeks starting in the range, with a 4-week rolling mean that includes earlier weeks."""
    period = selection.date_range()
    weekly_totals = _with_mean(
        selection.models.fct_weekly_summary, "week_start_date", 4, "rolling_4w"
    )
    return weekly_totals.filter(
        col("week_start_date").between(period.start, period.end)
    )


def activity_heatmap(selection: Selection) -> DataFrame:
    """Return one cell per athlete and day in the range, with distance, workout types and overall pace."""
    period = selection.date_range()
    pace = round_half_up(try_divide(F.sum("moving_time_min"), F.sum("distance_km")), 2)
    selected_day = when(selection.shows_run(), col("date_day")).alias("date_day")
    cells = selection.models.run_facts.groupBy("athlete_id", selected_day).agg(
        F.sum("distance_km").alias("distance_km"),
        concat_distinct("workout_type").alias("workout_types"),
        pace.cast("double").alias("avg_pace"),
        pace_text(pace, " /km").alias("pace_text"),
    )
    return fill_missing_days(
        cells, ["athlete_id"], period.start, period.end, _EMPTY_CELL
    )


def activity_week_strip(selection: Selection) -> DataFrame:
    """Return date-labelled heat map cells for a single-row strip, used when the range is too short for a calendar."""
    cells = activity_heatmap(replace(selection, period=selection.date_range("7 days")))
    date_formats = {"day_label": "EEE, MMM dd", "date_text": "EEEE, MMM dd yyyy"}
    return cells.withColumns(
        {
            name: date_format("date_day", pattern)
            for name, pattern in date_formats.items()
        }
    )


def calendar_cells(selection: Selection) -> DataFrame:
    """Return heat map cells with their calendar column (the week's Monday) and row (ISO weekday, 1 to 7)."""
    coordinates = {
        "week_start": start_of_week("date_day"),
        "day_of_week_iso": F.weekday("date_day") + 1,
    }
    return activity_heatmap(selection).withColumns(coordinates)


def calendar_grid(selection: Selection) -> DataFrame:
    """Pivot heat map distances to one row per athlete and week, with weekday columns and month markers."""
    # The layout has one row per day, so it is small enough to broadcast regardless of the number of athletes.
    layout = create_local_df(
        selection.models.spark,
        _build_week_layout(selection.date_range()),
        _LAYOUT_SCHEMA,
    )
    day = col("date_day")
    # A week label can cover both the first and last days of a year; on a collision, use the later date.
    distances = [
        max_by("distance_km", when(F.weekday(day) == weekday, day)).alias(name)
        for weekday, name in enumerate(WEEKDAYS)
    ]
    week_keys = ["week_label", "week_index"]
    display_columns = ["month_label", "starts_month", "is_visible"]
    return (
        activity_heatmap(selection)
        .join(broadcast(layout), "date_day")
        .groupBy("athlete_id", *week_keys, *display_columns)
        .agg(*distances)
        .select("athlete_id", *week_keys, *WEEKDAYS, *display_columns)
    )


def workout_distribution(selection: Selection) -> DataFrame:
    """Count runs per athlete, date range and workout type."""
    periods = selection.date_ranges()
    runs = join_matching_periods(
        selection.models.run_facts.filter(selection.shows_run(span(periods))), periods
    )
    return runs.groupBy("athlete_id", "preset", "workout_type").agg(
        count("*").alias("run_count")
    )


def workout_type_options(selection: Selection) -> DataFrame:
    """Return each athlete's workout type filter options, numbered alphabetically."""
    return (
        selection.models.run_facts.groupBy("athlete_id")
        .agg(sort_array(collect_set("workout_type")).alias("types"))
        .select("athlete_id", posexplode("types").alias("position", "workout_type"))
        .select("athlete_id", "workout_type", (col("position") + 1).alias("option_no"))
    )


def _with_mean(
    totals: DataFrame, order_column: str, window_size: int, output_column: str
) -> DataFrame:
    distance = col("total_distance_km")
    rolling_mean = avg(distance).over(trailing_window(window_size, order_column))
    return totals.select(
        "athlete_id",
        order_column,
        distance.alias("distance_km"),
        rolling_mean.alias(output_column),
    )


def _build_week_layout(period: Period) -> list[tuple]:
    """Build the calendar grid layout shared by all athletes, with one row per day in the period."""
    label_by_day = {
        day: f"{day.year}-W{day.isocalendar().week:02d}" for day in period.days()
    }
    index_by_label = {
        label: index for index, label in enumerate(dict.fromkeys(label_by_day.values()))
    }
    indexes_by_month: dict[str, list[int]] = {}
    for day, label in label_by_day.items():
        indexes_by_month.setdefault(f"{day:%b %Y}", []).append(index_by_label[label])
    month_by_midpoint = {
        (min(indexes) + max(indexes)) // 2: month
        for month, indexes in indexes_by_month.items()
    }
    month_starts = {min(indexes) for indexes in indexes_by_month.values()} - {0}
    layout_by_label = {
        label: (
            index,
            month_by_midpoint.get(index),
            index in month_starts,
            index >= len(index_by_label) - VISIBLE_WEEKS,
        )
        for label, index in index_by_label.items()
    }
    return [
        (day, label, *layout_by_label[label]) for day, label in label_by_day.items()
    ]
