"""Streaming job that updates time in heart-rate zones, handling late and out-of-order samples."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pacelake.models.zones import (
    HeartRateZone,
    heartrate_samples,
    merge_zone_blocks,
    zone_blocks,
)
from pacelake.operators.blocks import BLOCK_KEYS, with_block
from pacelake.partitioning import BY_ACTIVITY, RangePartitioner
from pacelake.streaming.runner import start_stream
from pacelake.warehouse import Warehouse

ZONE_SECONDS_TABLE = "live.zone_seconds"
SAMPLES_TABLE = "state.heartrate_samples"
BLOCKS_TABLE = "state.zone_blocks"

# Samples are partitioned by activity. An unbounded recording rolls over to another partition every 256 blocks (seven
# weeks), so its new samples don't force every batch to read its full history.
_BY_BLOCK = RangePartitioner(
    f"if(block < 256, activity_id, (block div 256) * {2**BY_ACTIVITY.least_bits})"
)


def keep_zone_seconds(
    warehouse: Warehouse,
    raw_streams: DataFrame,
    zones: list[HeartRateZone],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per activity and zone, matching the batch model over all samples received so far.

    A late sample splits an interval that was already counted, so state retains every sample's time and heart rate.
    """
    samples = with_block(heartrate_samples(raw_streams))
    blocks = zone_blocks(samples, zones)
    tables = {
        SAMPLES_TABLE: (samples.schema, _BY_BLOCK),
        BLOCKS_TABLE: (blocks.schema, BY_ACTIVITY),
        ZONE_SECONDS_TABLE: (merge_zone_blocks(blocks).schema, BY_ACTIVITY),
    }
    return start_stream(
        warehouse,
        "zone_seconds",
        samples,
        partial(_apply_batch, zones),
        tables,
        interval,
    )


def _apply_batch(
    zones: list[HeartRateZone], warehouse: Warehouse, arrived: DataFrame
) -> None:
    """Recompute only the time blocks with new samples, reusing stored aggregates for the rest of the recording."""
    affected_blocks = arrived.select(*BLOCK_KEYS).distinct()
    activity_ids = arrived.select("activity_id").distinct()
    warehouse.upsert(SAMPLES_TABLE, arrived, [*BLOCK_KEYS, "time_offset"])
    warehouse.replace_groups(
        BLOCKS_TABLE,
        affected_blocks,
        zone_blocks(warehouse.lookup(SAMPLES_TABLE, affected_blocks), zones),
    )
    warehouse.replace_groups(
        ZONE_SECONDS_TABLE,
        activity_ids,
        merge_zone_blocks(warehouse.lookup(BLOCKS_TABLE, activity_ids)),
    )
