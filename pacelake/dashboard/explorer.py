"""Explorer page datasets: the activity list and per-activity splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    format_string,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from pacelake.dashboard.selection import Selection
from pacelake.functions.measures import tenths
from pacelake.functions.text import format_fixed, pace_text
from pacelake.operators.groups import (
    bucket_position,
    with_group_aggregates,
    with_running_total,
)

_ACTIVITY_LIST_COLUMNS = [
    "date_day",
    "name",
    "workout_type",
    "distance_km",
    "moving_time_min",
    "pace_text",
    "elevation_m",
    "average_heartrate",
    "gear_name",
    "label",
]


def activity_list(selection: Selection) -> DataFrame:
    """Return the selected runs formatted for display and numbered per athlete, latest first."""
    name = coalesce("name", lit("None"))
    distance = format_fixed(col("distance_km"), 1, "km")
    display_columns = {
        "pace_text": pace_text(col("avg_pace_min_per_km")),
        "label": format_string(
            "%s - %s (%s)", col("date_day").cast("string"), name, distance
        ),
    }
    runs = selection.models.fct_activities.filter(selection.shows_run()).withColumns(
        display_columns
    )
    # Use a running count because `row_number` would sort all of a club account's runs in a single task.
    numbered_runs = with_running_total(
        runs.select("activity_id", "athlete_id", "start_date", *_ACTIVITY_LIST_COLUMNS),
        "list_no",
        lit(1),
        keys=["athlete_id"],
        order=[desc("start_date"), desc("activity_id")],
    )
    return numbered_runs.select(
        "activity_id", "athlete_id", col("list_no").cast("int"), *_ACTIVITY_LIST_COLUMNS
    )


def split_analysis(selection: Selection) -> DataFrame:
    """Return all laps rounded for display, with speed as a percentage of the activity's fastest lap."""
    return analyze_splits(selection.models.stg_splits)


def analyze_splits(splits: DataFrame) -> DataFrame:
    """Compute `split_analysis` for a subset of activities. `splits` must include every lap of each activity."""
    rounded_columns = [
        tenths(col(name)).alias(name)
        for name in ("lap_distance_km", "pace_min_per_km", "average_heartrate")
    ]
    laps = splits.select("activity_id", "lap_index", *rounded_columns).filter(
        col("lap_distance_km") > 0
    )
    pace = col("pace_min_per_km")
    speed = when(pace > 0, try_divide(lit(1), pace))
    laps_with_top_speed = with_group_aggregates(
        laps, ["activity_id"], bucket_position("lap_index"), top_speed=F.max(speed)
    )
    width_pct = zeroifnull(speed / col("top_speed") * 100)
    return laps_with_top_speed.withColumns(
        {"width_pct": width_pct, "pace_text": pace_text(pace)}
    ).drop("top_speed")
