"""Jobs that ingest the activity service's deliveries: full backfill, recent-activity sync and date range backfill."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from pacelake.models.catalog import get_table_name
from pacelake.operators.groups import join_skewed
from pacelake.plans import bronze
from pacelake.quality.delivery_audits import find_duplicate_keys
from pacelake.quality.quarantine import quarantine
from pacelake.session import cached, run_concurrently
from pacelake.sources.activity_feed import (
    DEFAULT_SYNC_LIMIT,
    deduplicate_activities,
    get_recent_activities_per_athlete,
    parse_activities,
)
from pacelake.sources.deliveries import accepted
from pacelake.sources.gear_feed import parse_gear
from pacelake.sources.sensor_feed import (
    BASE_MEASURES,
    POSITION_MEASURES,
    parse_recordings,
)
from pacelake.sources.tables import InputFolder, reads_documents
from pacelake.warehouse import Warehouse

LAST_SYNC_TABLE = "reports.last_sync"
LAST_RANGE_BACKFILL_TABLE = "reports.last_range_fill"


class DuplicateKeyError(ValueError):
    """Raised when a strict load finds a duplicate key within a batch."""


@dataclass(frozen=True)
class LoadOptions:
    """`positions` also loads coordinates and speed. `strict` raises on duplicate keys instead of keeping the last."""

    positions: bool = False
    strict: bool = False

    @property
    def measures(self) -> dict[str, str]:
        return BASE_MEASURES | POSITION_MEASURES if self.positions else BASE_MEASURES

    def sample_patches(self, recordings: DataFrame) -> DataFrame:
        return bronze.sample_patches(recordings, self.measures)


class ParsedFeeds(NamedTuple):
    """The parsed deliveries of the three feeds."""

    activity: DataFrame
    stream: DataFrame
    gear: DataFrame


@reads_documents
def backfill(
    warehouse: Warehouse, inputs: InputFolder, options: LoadOptions = LoadOptions()
) -> None:
    """Merge every delivery into the bronze tables. Invalid deliveries are quarantined without affecting the rest."""
    bronze.create_tables(warehouse)
    with _parse_feeds(inputs, options) as feeds:
        _load_feeds(warehouse, feeds, ParsedFeeds(*map(accepted, feeds)), options)
    warehouse.commit()


@reads_documents
def sync_newest(
    warehouse: Warehouse,
    inputs: InputFolder,
    count: int = DEFAULT_SYNC_LIMIT,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Merge each athlete's `count` most recent activities, along with their samples, laps and gear.

    Returns the selected activities, each with the `action` taken: `insert` or `update`.
    """
    bronze.create_tables(warehouse)
    with _parse_feeds(inputs, options) as feeds:
        recent = get_recent_activities_per_athlete(
            deduplicate_activities(accepted(feeds.activity)), count
        )
        action = when(col("is_stored"), "update").otherwise("insert").alias("action")
        with cached(recent.select("activity_id", "gear_id")) as ids:
            selected = warehouse.replace(
                LAST_SYNC_TABLE,
                _mark_stored(ids, warehouse).select(*ids.columns, action),
            )
        if selected.isEmpty():
            quarantine(warehouse, **feeds._asdict())
        else:
            selected_feeds = ParsedFeeds(
                _filter_to_selected(selected, feeds.activity, "activity_id"),
                _filter_to_selected(selected, feeds.stream, "activity_id"),
                _filter_to_selected(selected, feeds.gear, "gear_id"),
            )
            _load_feeds(warehouse, feeds, selected_feeds, options)
    warehouse.commit()
    return selected.drop("gear_id")


@reads_documents
def merge_recordings(
    warehouse: Warehouse, inputs: InputFolder, options: LoadOptions = LoadOptions()
) -> None:
    """Merge only the sensor payloads into the samples, and quarantine those that cannot be loaded."""
    bronze.create_tables(warehouse, ["raw_streams"])
    with cached(
        parse_recordings(inputs.read("stream_payloads"), options.measures)
    ) as parsed:
        steps = [
            lambda: bronze.apply_patches(
                warehouse, "raw_streams", accepted(parsed), options.sample_patches
            ),
            lambda: quarantine(warehouse, stream=parsed),
        ]
        run_concurrently(warehouse.spark, steps)
    warehouse.commit()


@reads_documents
def fill_date_range(
    warehouse: Warehouse,
    inputs: InputFolder,
    after: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Insert delivered activities that start strictly between `after` and `before`, leaving existing rows unchanged.

    Returns every delivered activity in the range, and whether it was `inserted`.
    """
    bronze.create_tables(warehouse)
    activities = deduplicate_activities(
        accepted(parse_activities(inputs.read("activity_payloads")))
    )
    if after:
        activities = activities.filter(col("start_date") > after)
    if before:
        activities = activities.filter(col("start_date") < before)
    with cached(activities):
        statuses = _mark_stored(activities, warehouse).select(
            "activity_id", (~col("is_stored")).alias("inserted")
        )
        report = warehouse.replace(LAST_RANGE_BACKFILL_TABLE, statuses)
        warehouse.insert_missing(
            get_table_name("raw_activities"), activities, ["activity_id"]
        )
    warehouse.commit()
    return report


def summarize_loaded_activities(
    warehouse: Warehouse, activity_ids: DataFrame | None = None
) -> DataFrame:
    """Return the stored activities enriched with `gear_name`, `lap_count` and `sample_count`.

    If `activity_ids` is given, look up only those, pruning partitions of the activity, lap and sample tables.
    """
    activities = bronze.read_table(warehouse, "raw_activities", activity_ids)
    # Many activities have a null gear_id. They bypass the join to avoid skewing a single task.
    gear = bronze.read_table(warehouse, "raw_gear").select(
        "gear_id", col("name").alias("gear_name")
    )
    with_gear, without_gear = (
        activities.filter(predicate("gear_id")) for predicate in (isnotnull, isnull)
    )
    activities = with_gear.join(gear, "gear_id", "left").unionByName(
        without_gear, allowMissingColumns=True
    )
    for name, column in (("raw_laps", "lap_count"), ("raw_streams", "sample_count")):
        counts = (
            bronze.read_table(warehouse, name, activity_ids)
            .groupBy("activity_id")
            .agg(F.count("*").alias(column))
        )
        activities = activities.join(counts, "activity_id", "left").fillna(0, column)
    return activities


@contextmanager
def _parse_feeds(inputs: InputFolder, options: LoadOptions) -> Iterator[ParsedFeeds]:
    """Parse and cache the feeds, so each payload is parsed once even if it is loaded into several tables."""
    with (
        cached(
            parse_activities(inputs.read("activity_payloads"), with_splits=True)
        ) as activity,
        cached(
            parse_recordings(inputs.read("stream_payloads"), options.measures)
        ) as stream,
        cached(parse_gear(inputs.read("gear_payloads"))) as gear,
    ):
        yield ParsedFeeds(activity, stream, gear)


def _load_feeds(
    warehouse: Warehouse,
    feeds: ParsedFeeds,
    selected: ParsedFeeds,
    options: LoadOptions,
) -> None:
    if options.strict and (
        duplicate := find_duplicate_keys(selected.activity, selected.stream).first()
    ):
        raise DuplicateKeyError(
            f"A key comes more than once in its batch, for example {duplicate.asDict()}"
        )
    steps = [
        lambda: bronze.apply_patches(
            warehouse, "raw_streams", selected.stream, options.sample_patches
        ),
        lambda: bronze.apply_patches(
            warehouse, "raw_activities", selected.activity, bronze.sync_run_patches
        ),
        lambda: bronze.apply_patches(
            warehouse, "raw_laps", selected.activity, bronze.lap_patches
        ),
        lambda: bronze.apply_patches(
            warehouse, "raw_gear", selected.gear, bronze.gear_patches
        ),
        lambda: quarantine(warehouse, **feeds._asdict()),
    ]
    run_concurrently(warehouse.spark, steps)


def _filter_to_selected(
    selected: DataFrame, feed: DataFrame, join_key: str
) -> DataFrame:
    return join_skewed(
        accepted(feed), selected.select(join_key).distinct(), [join_key], "semi"
    )


def _mark_stored(activities: DataFrame, warehouse: Warehouse) -> DataFrame:
    existing = bronze.read_table(
        warehouse, "raw_activities", activities.select("activity_id")
    )
    stored_flags = existing.select("activity_id", lit(True).alias("is_stored"))
    return activities.join(stored_flags, "activity_id", "left").fillna(
        False, "is_stored"
    )
