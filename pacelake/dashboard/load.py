"""Training-load page datasets: form (TSB) and ramp rate, the seven-day change in fitness (CTL).

All windows are partitioned by athlete over daily rows, so partition size is bounded by the calendar, not the run count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    least,
    lit,
    max_by,
    row_number,
    when,
)

from pacelake.dashboard.selection import Selection
from pacelake.functions.labels import RISKY_RAMP, form_band, ramp_band
from pacelake.functions.measures import round_float_noise
from pacelake.operators.series import join_matching_periods
from pacelake.periods import Period, span

RAMP_DAYS = 7

# Chart axis padding.
LOAD_MARGIN = 3
HEADROOM = 1.1


def ramp_rate(selection: Selection) -> DataFrame:
    """Return daily load with its ramp rate and status band. Ramp rate is null for the range's first seven days."""
    load = _get_period_load(selection, selection.date_range()).drop("days_back")
    ramp_rates = load.withColumn("ramp_rate", round_float_noise(_ramp_rate()))
    return ramp_rates.withColumn("ramp_status", ramp_band(col("ramp_rate")))


def form_status(selection: Selection) -> DataFrame:
    """Return the latest form and ramp rate per athlete and date range, with status bands and prior-week values."""
    periods = selection.date_ranges()
    days_back = col("days_back")
    recent_load = _get_period_load(
        selection, Period.ending(span(periods).end, 2 * RAMP_DAYS + 1)
    )
    current_ctl, ctl_1w_ago, ctl_2w_ago = (
        F.max(when(days_back == weeks * RAMP_DAYS, col("ctl"))) for weeks in range(3)
    )
    form = max_by("tsb", "date_day")
    ramp = round_float_noise(current_ctl - ctl_1w_ago)
    return (
        join_matching_periods(recent_load, periods)
        .groupBy("athlete_id", "preset")
        .agg(
            form.alias("tsb"),
            form_band(form).alias("tsb_status"),
            max_by("tsb", when(days_back <= RAMP_DAYS, days_back)).alias("tsb_before"),
            ramp.alias("ramp_rate"),
            when(ctl_1w_ago.isNull(), 0.0)
            .otherwise(round_float_noise(ctl_1w_ago - ctl_2w_ago))
            .alias("ramp_before"),
            ramp_band(ramp).alias("ramp_status"),
        )
    )


def ramp_risk_periods(selection: Selection) -> DataFrame:
    """Group consecutive days with a risky ramp rate into periods. Each ends on the first safe day, unless still open."""
    last_day = lit(selection.date_range().end)
    risky_days = ramp_rate(selection).filter(col("ramp_rate") > RISKY_RAMP)
    streak_key = date_sub("date_day", row_number().over(_daily_window()))
    return (
        risky_days.withColumn("stretch", streak_key)
        .groupBy("athlete_id", "stretch")
        .agg(
            F.min("date_day").alias("start_date"),
            least(date_add(F.max("date_day"), 1), last_day).alias("end_date"),
            (F.max("date_day") == last_day).alias("is_open"),
            count("*").cast("int").alias("risk_days"),
            F.max("ramp_rate").alias("peak_ramp"),
        )
        .drop("stretch")
    )


def ramp_weekly_samples(selection: Selection) -> DataFrame:
    """Sample the ramp rate for a sparkline every seven days, counting back from the end of the range."""
    days_back = datediff(lit(selection.date_range().end), "date_day")
    samples = ramp_rate(selection).filter(
        col("ramp_rate").isNotNull() & (days_back % RAMP_DAYS == 0)
    )
    return samples.select(
        "athlete_id",
        "date_day",
        row_number().over(_daily_window()).alias("point_no"),
        "ramp_rate",
    )


def load_chart_ranges(selection: Selection) -> DataFrame:
    """Return padded axis bounds for the load chart and ramp sparkline, per athlete and date range."""
    periods = selection.date_ranges()
    load = _get_period_load(selection, span(periods)).withColumn("rise", _ramp_rate())
    is_plotted = (col("days_back") % RAMP_DAYS == 0) & (
        datediff("date_day", "period_start") >= RAMP_DAYS
    )
    padded_ramp = col("rise") * HEADROOM
    bounds = {
        "load_min": F.min(least("ctl", "atl", "tsb")) - LOAD_MARGIN,
        "load_max": F.max(greatest("ctl", "atl", "tsb")) + LOAD_MARGIN,
        "distance_max": F.max("daily_distance") * HEADROOM,
        "ramp_min": F.min(when(is_plotted, least(padded_ramp, lit(0)))),
        "ramp_max": F.max(when(is_plotted, greatest(padded_ramp, lit(RISKY_RAMP)))),
    }
    grouped = join_matching_periods(load, periods).groupBy("athlete_id", "preset")
    return grouped.agg(
        *(round_float_noise(bound).alias(name) for name, bound in bounds.items())
    )


def _get_period_load(selection: Selection, period: Period) -> DataFrame:
    """Return the training load for a period, with `days_back` counted from its end date."""
    return selection.models.load_during(period).withColumn(
        "days_back", datediff(lit(period.end), "date_day")
    )


def _daily_window() -> WindowSpec:
    return Window.partitionBy("athlete_id").orderBy("date_day")


def _ramp_rate() -> Column:
    return col("ctl") - lag("ctl", RAMP_DAYS).over(_daily_window())
