"""Home page datasets: per-athlete summaries that ignore the date range and workout type filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first

from pacelake.dashboard.selection import Selection
from pacelake.functions.labels import form_band
from pacelake.functions.measures import to_hours
from pacelake.operators.groups import top_n_per_group
from pacelake.periods import Period


def lifetime_stats(selection: Selection) -> DataFrame:
    """Return each athlete's all-time totals."""
    return (
        selection.models.run_facts.filter(selection.has_sport())
        .groupBy("athlete_id")
        .agg(
            count("*").alias("total_runs"),
            F.sum("distance_km").alias("total_distance_km"),
            to_hours(F.sum("moving_time")).alias("total_hours"),
            F.sum("elevation_m").alias("total_elevation_m"),
        )
    )


def latest_run(selection: Selection) -> DataFrame:
    """Return each athlete's most recent run. A null start date sorts as the most recent."""
    runs = selection.models.run_facts.filter(selection.has_sport())
    latest_runs = top_n_per_group(
        runs, ["athlete_id"], [desc_nulls_first("start_date"), desc("activity_id")]
    )
    pace = col("avg_pace_min_per_km").alias("avg_pace")
    return latest_runs.select(
        "athlete_id", "activity_id", "name", "date_day", "distance_km", pace
    )


def latest_form(selection: Selection) -> DataFrame:
    """Return each athlete's form (TSB) and its status band on the as-of date."""
    models = selection.models
    latest_load = models.load_during(Period.ending(models.as_of, 1))
    return latest_load.select(
        "athlete_id", "date_day", "tsb", form_band(col("tsb")).alias("tsb_status")
    )
