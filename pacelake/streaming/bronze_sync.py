"""Streaming jobs that sync the bronze activity and sample tables.

Each value is stored with the delivery that set it, so a late delivery cannot overwrite values from a newer one.
This version metadata is kept in the table itself, which avoids a state store as large as the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pacelake.plans import bronze
from pacelake.quality.quarantine import quarantine
from pacelake.session import run_concurrently
from pacelake.sources.activity_feed import parse_activities
from pacelake.sources.deliveries import accepted
from pacelake.sources.sensor_feed import parse_recordings
from pacelake.sources.tables import reads_documents
from pacelake.streaming.runner import start_stream
from pacelake.warehouse import Warehouse

# Each stream has its own quarantine table, so both can commit to the same warehouse without write conflicts.
QUARANTINE_TABLES = {
    "activity": "reports.rejected_live_activities",
    "stream": "reports.rejected_live_recordings",
}


def sync_activities(
    warehouse: Warehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of activity responses into the activity table, updating only the columns each one supplies."""
    parsed = parse_activities(deliveries)
    return _start_sync_stream(
        warehouse,
        "activity",
        parsed,
        "raw_activities",
        bronze.activity_patches,
        interval,
    )


def sync_samples(
    warehouse: Warehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of sensor responses into the sample table, updating only the series each one supplies."""
    parsed = parse_recordings(deliveries)
    return _start_sync_stream(
        warehouse, "stream", parsed, "raw_streams", bronze.sample_patches, interval
    )


@reads_documents
def _start_sync_stream(
    warehouse: Warehouse,
    feed: str,
    parsed: DataFrame,
    name: str,
    patches_of: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    def apply_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        tasks = [
            lambda: bronze.apply_patches(
                batch_warehouse, name, accepted(batch_df), patches_of
            ),
            lambda: quarantine(
                batch_warehouse, QUARANTINE_TABLES[feed], **{feed: batch_df}
            ),
        ]
        run_concurrently(batch_warehouse.spark, tasks)

    bronze.create_tables(warehouse, [name])
    return start_stream(warehouse, name, parsed, apply_batch, {}, interval)
