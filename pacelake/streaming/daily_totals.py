"""Streaming job that updates each athlete's daily totals as activities are added and edited."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from pacelake.functions.dates import utc_day
from pacelake.functions.measures import to_kilometres, to_minutes
from pacelake.models.gold import build_run_aggregates
from pacelake.models.silver import is_valid_run
from pacelake.operators.groups import top_n_per_group
from pacelake.partitioning import BY_ACTIVITY, BY_DAY
from pacelake.session import cached
from pacelake.sources.activity_feed import parse_activities
from pacelake.sources.deliveries import DELIVERY_ORDER, accepted, latest_first
from pacelake.sources.tables import reads_documents
from pacelake.streaming.runner import start_stream
from pacelake.warehouse import Warehouse

DAILY_TOTALS_TABLE = "live.daily_totals"
# Each activity's contribution is stored twice to support lookups both by activity and by day.
ACTIVITY_CONTRIBUTIONS_TABLE = "state.contributions_by_activity"
DAY_CONTRIBUTIONS_TABLE = "state.contributions_by_day"

_DAY_KEYS = ["date_day", "athlete_id"]


@reads_documents
def keep_daily_totals(
    warehouse: Warehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one row per athlete and day with at least one run.

    Only the latest delivery of each activity is used. If it is not a valid run with a date, the activity is excluded.
    """
    contributions = accepted(parse_activities(deliveries)).select(
        "activity_id",
        *DELIVERY_ORDER,
        "athlete_id",
        when(is_valid_run(), utc_day("start_date")).alias("date_day"),
        to_kilometres(col("distance")).alias("distance_km"),
        to_minutes(col("moving_time")).alias("moving_time_min"),
        col("total_elevation_gain").alias("elevation_m"),
    )
    tables = {
        ACTIVITY_CONTRIBUTIONS_TABLE: (contributions.schema, BY_ACTIVITY),
        DAY_CONTRIBUTIONS_TABLE: (contributions.schema, BY_DAY),
        DAILY_TOTALS_TABLE: (_aggregate_daily_totals(contributions).schema, BY_DAY),
    }
    return start_stream(
        warehouse, "daily_totals", contributions, _apply_batch, tables, interval
    )


def _apply_batch(warehouse: Warehouse, arrived: DataFrame) -> None:
    """Recompute totals for the old and new days of the batch's activities; subtracting would accumulate errors."""
    activity_ids = arrived.select("activity_id")
    previous = warehouse.lookup(ACTIVITY_CONTRIBUTIONS_TABLE, activity_ids)
    warehouse.merge(
        ACTIVITY_CONTRIBUTIONS_TABLE,
        arrived,
        ["activity_id"],
        lambda existing: _get_latest_contributions(existing.unionByName(arrived)),
    )
    current = warehouse.lookup(ACTIVITY_CONTRIBUTIONS_TABLE, activity_ids).dropna(
        subset="date_day"
    )
    with cached(
        previous.unionByName(current).select(*_DAY_KEYS, "activity_id").dropna()
    ) as affected_keys:
        warehouse.replace_groups(DAY_CONTRIBUTIONS_TABLE, affected_keys, current)
        affected_days = affected_keys.select(*_DAY_KEYS).distinct()
        warehouse.replace_groups(
            DAILY_TOTALS_TABLE,
            affected_days,
            _aggregate_daily_totals(
                warehouse.lookup(DAY_CONTRIBUTIONS_TABLE, affected_days)
            ),
        )


def _get_latest_contributions(contributions: DataFrame) -> DataFrame:
    return top_n_per_group(contributions, ["activity_id"], latest_first())


def _aggregate_daily_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("athlete_id", "date_day").agg(*build_run_aggregates())
