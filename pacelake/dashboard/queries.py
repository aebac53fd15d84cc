"""Entry points that build each dashboard dataset from a data directory, using the default sidebar filters."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.dashboard import (
    explorer,
    gear,
    home,
    kpis,
    load,
    overview,
    pages,
    performance,
)
from pacelake.dashboard.selection import Selection
from pacelake.models.catalog import Models


def lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's all-time road running statistics."""
    return home.lifetime_stats(_default_selection(spark, data_dir))


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's most recent road run."""
    return home.latest_run(_default_selection(spark, data_dir))


def latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's form on the as-of date."""
    return home.latest_form(_default_selection(spark, data_dir))


def kpi_period_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five KPIs with the previous period, for each date preset."""
    return kpis.kpi_period_compare(_default_selection(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and their changes, formatted for display on cards."""
    return kpis.kpi_cards(_default_selection(spark, data_dir))


def distance_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily distance and its 7-day rolling average for the last 30 days."""
    return overview.distance_trend_daily(_default_selection(spark, data_dir))


def distance_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly distance and its 4-week rolling average for the last year."""
    return overview.distance_trend_weekly(_default_selection(spark, data_dir))


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one heatmap cell per athlete and day for the last year."""
    return overview.activity_heatmap(_default_selection(spark, data_dir))


def activity_week_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled heatmap cell per athlete and day for the last week."""
    return overview.activity_week_strip(_default_selection(spark, data_dir))


def calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last year's daily distances as a week-by-weekday grid."""
    return overview.calendar_grid(_default_selection(spark, data_dir))


def workout_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count road runs by workout type, for each date preset."""
    return overview.workout_distribution(_default_selection(spark, data_dir))


def workout_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workout types that each athlete can filter by."""
    return overview.workout_type_options(_default_selection(spark, data_dir))


def pace_trend_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pace chart's data points, for each date preset."""
    return performance.pace_trend_by_range(_default_selection(spark, data_dir))


def pace_heartrate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pace and heart rate of each road run in the last year."""
    return performance.pace_heartrate_points(_default_selection(spark, data_dir))


def zone_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes per heart-rate zone, for each date preset."""
    return performance.zone_minutes(_default_selection(spark, data_dir))


def cadence_by_workout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean cadence per workout type, for each date preset."""
    return performance.cadence_by_workout(_default_selection(spark, data_dir))


def cadence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cadence histogram across all athletes."""
    return performance.cadence_histogram(_default_selection(spark, data_dir))


def ramp_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily training load and the weekly change in fitness for the last year."""
    return load.ramp_rate(_default_selection(spark, data_dir))


def form_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest form and ramp rate with a week earlier, for each date preset."""
    return load.form_status(_default_selection(spark, data_dir))


def ramp_risk_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in the last year when training load rose fast enough to risk injury."""
    return load.ramp_risk_periods(_default_selection(spark, data_dir))


def ramp_weekly_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ramp rate sample per week for the last year."""
    return load.ramp_weekly_samples(_default_selection(spark, data_dir))


def load_chart_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis ranges of the training-load charts, for each date preset."""
    return load.load_chart_ranges(_default_selection(spark, data_dir))


def gear_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each gear item's expected lifespan has been used."""
    return gear.gear_wear(_default_selection(spark, data_dir))


def gear_chart_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis range of each athlete's gear wear chart."""
    return gear.gear_chart_range(_default_selection(spark, data_dir))


def gear_weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly distance per shoe for the last year."""
    return gear.gear_weekly_usage(_default_selection(spark, data_dir))


def activity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all road runs in the last year, formatted for display."""
    return explorer.activity_list(_default_selection(spark, data_dir))


def split_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lap with the fastest lap of the same activity."""
    return explorer.split_analysis(_default_selection(spark, data_dir))


def dashboard_page_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's page per date preset: one row per panel and item, shaped for display and in page order."""
    return pages.summarize_panels(
        pages.build_panels(_default_selection(spark, data_dir))
    )


def _default_selection(spark: SparkSession, data_dir: str) -> Selection:
    return Selection(Models.over_folder(spark, data_dir))
