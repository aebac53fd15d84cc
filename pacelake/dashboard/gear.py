"""Gear page datasets: shoe wear and weekly usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    get,
    greatest,
    lit,
    map_from_entries,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pacelake.dashboard.selection import Selection
from pacelake.functions.dates import is_in_period, start_of_week
from pacelake.functions.labels import GEAR_LIFE_KM, first_matching_label, wear_band
from pacelake.functions.measures import round_float_noise
from pacelake.functions.text import format_fixed
from pacelake.operators.groups import join_skewed
from pacelake.session import materialize

# The wear chart always shows the replacement threshold and leaves room for a label after its longest bar.
MIN_AXIS_PERCENT = 105
LABEL_PADDING_PERCENT = 40

# An athlete's gear items with the same name are charted as one series.
_GEAR_KEYS = ["athlete_id", "gear_name"]


def gear_wear(selection: Selection) -> DataFrame:
    """Return all gear with recorded distance and the percentage of its lifespan used."""
    distance = col("cumulative_distance_km")
    percent_used = round_float_noise(distance / GEAR_LIFE_KM * 100)
    return _filter_used_gear(selection).select(
        "gear_id",
        "athlete_id",
        "name",
        "brand_name",
        "model_name",
        "retired",
        round_float_noise(distance).alias("cumulative_distance_km"),
        percent_used.alias("percent_used"),
        wear_band(percent_used).alias("wear_band"),
        concat(
            format_fixed(distance, 1, " km — "), format_fixed(percent_used, 0, "% used")
        ).alias("label"),
    )


def gear_chart_range(selection: Selection) -> DataFrame:
    """Return the wear chart's axis maximum for each athlete."""
    percent_max = greatest(
        F.max("percent_used") + LABEL_PADDING_PERCENT, lit(MIN_AXIS_PERCENT)
    )
    return (
        gear_wear(selection).groupBy("athlete_id").agg(percent_max.alias("percent_max"))
    )


def gear_weekly_usage(selection: Selection) -> DataFrame:
    """Return distance per gear name for each of the athlete's active weeks, starting from the name's first use.

    The week in which usage drops to zero is labelled `retired` if any used gear of that name is retired, else `benched`.
    """
    runs = selection.models.fct_activities.filter(
        col("gear_name").isNotNull()
        & is_in_period(col("start_date"), selection.date_range())
    ).withColumn("week_start", start_of_week("date_day"))
    weekly_totals = materialize(
        runs.groupBy(*_GEAR_KEYS, "week_start").agg(F.sum("distance_km").alias("km"))
    )
    active_weeks = weekly_totals.groupBy("athlete_id").agg(
        sort_array(collect_set("week_start")).alias("weeks")
    )
    retired_gear = (
        _filter_used_gear(selection)
        .filter("retired")
        .select("athlete_id", col("name").alias("gear_name"), "retired")
    )
    usage = _distance_by_week(weekly_totals).join(
        retired_gear.distinct(), _GEAR_KEYS, "left"
    )

    km_by_week = col("km_by_week")
    position = col("position")
    distance = zeroifnull(km_by_week[col("week_start")])
    previous_distance = when(
        position > 0, zeroifnull(km_by_week[get("weeks", position - 1)])
    )
    usage_stopped = (distance == 0) & (previous_distance > 0)
    return (
        join_skewed(usage, active_weeks, ["athlete_id"])
        .withColumn("weeks", F.filter("weeks", lambda week: week >= col("first_week")))
        .select("*", posexplode_outer("weeks").alias("position", "week_start"))
        .select(
            *_GEAR_KEYS,
            "week_start",
            distance.alias("distance_km"),
            previous_distance.alias("prev_distance_km"),
            first_matching_label(
                [
                    (usage_stopped & col("retired"), "retired"),
                    (usage_stopped, "benched"),
                ],
                "",
            ).alias("note"),
        )
    )


def _distance_by_week(weekly_totals: DataFrame) -> DataFrame:
    """Build a week-to-distance map per athlete and gear name, with at most one entry per week in the range."""
    return weekly_totals.groupBy(*_GEAR_KEYS).agg(
        F.min("week_start").alias("first_week"),
        map_from_entries(collect_list(struct("week_start", "km"))).alias("km_by_week"),
    )


def _filter_used_gear(selection: Selection) -> DataFrame:
    return selection.models.dim_gear.filter(col("cumulative_distance_km") > 0)
