"""The overview page's five KPIs, compared with the previous period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline_outer,
    lit,
    struct,
    try_divide,
    when,
)

from pacelake.dashboard.selection import Selection
from pacelake.functions.labels import first_matching_label
from pacelake.functions.measures import round_float_noise, to_hours, stable_sum, total
from pacelake.functions.text import format_fixed, grouped_text, round_half_up, pace_text
from pacelake.operators.series import cross_join_periods


def kpi_period_compare(selection: Selection) -> DataFrame:
    """Compute current and previous values per athlete, date range and metric in a single aggregation.

    `delta` is positive for an improvement. It is in minutes per kilometre for pace, and a percent change otherwise.
    """
    day = col("date_day")
    start = col("period_start")
    matches_filters = selection.has_sport_and_type()
    current_aggs = _kpi_aggregates(
        matches_filters & day.between(start, col("period_end"))
    )
    previous_aggs = _kpi_aggregates(
        matches_filters & (day >= col("previous_start")) & (day < start)
    )
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            current_aggs[metric].alias("current_value"),
            previous_aggs[metric].alias("previous_value"),
        )
        for metric in current_aggs
    ]
    current = col("current_value")
    previous = col("previous_value")
    delta = when(col("metric") == "pace", previous - current).otherwise(
        try_divide(current - previous, previous) * 100
    )
    return (
        cross_join_periods(selection.models.run_facts, selection.date_ranges())
        .groupBy("athlete_id", "preset")
        .agg(array(*metric_structs).alias("figures"))
        .select("athlete_id", "preset", inline_outer("figures"))
        .withColumn("delta", round_float_noise(delta))
    )


def kpi_cards(selection: Selection) -> DataFrame:
    """Format KPI values and deltas for the dashboard cards."""
    metric = col("metric")
    value = col("current_value")
    delta = col("delta")
    is_pace = metric == "pace"
    value_text = (
        when(is_pace, coalesce(pace_text(value), lit("0:00")))
        .when(metric == "distance", format_fixed(value, 1, " km"))
        .when(metric == "duration", format_fixed(value, 1, " hrs"))
        .when(metric == "elevation", grouped_text(value, " m"))
        .otherwise(grouped_text(value))
    )
    pace_diff = F.abs(col("previous_value") - value)
    delta_text = (
        when(~is_pace, format_fixed(delta, 1, "%"))
        .when(delta > 0, pace_text(pace_diff, " faster"))
        .when(delta < 0, pace_text(pace_diff, " slower"))
        .when(delta == 0, "0:00")
    )
    display_delta = when(is_pace, delta).otherwise(round_half_up(delta, 1))
    return kpi_period_compare(selection).select(
        "athlete_id",
        "preset",
        "metric",
        value_text.alias("value_text"),
        delta_text.alias("delta_text"),
        first_matching_label(
            [(display_delta > 0, "better"), (display_delta < 0, "worse")], "flat"
        ).alias("trend"),
    )


def _kpi_aggregates(condition: Column) -> dict[str, Column]:
    """Build KPI aggregate expressions over runs matching `condition`. Pace is an unweighted mean across runs."""

    def value_if_matched(column: str) -> Column:
        return when(condition, col(column))

    return {
        "distance": stable_sum(value_if_matched("distance_km")),
        "runs": count_if(condition).cast("double"),
        "pace": avg(value_if_matched("avg_pace_min_per_km")),
        "duration": to_hours(total(value_if_matched("moving_time"))),
        "elevation": stable_sum(value_if_matched("elevation_m")),
    }
