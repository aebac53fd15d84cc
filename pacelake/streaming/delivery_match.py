"""Streaming job that matches each activity delivery to the next sensor response.

A stream-stream outer join requires a watermark, which would drop late rows and delay unmatched ones. Instead, both
feeds are bucketed by activity and 30-minute slot, and each micro-batch recomputes matches for the affected slots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pacelake.functions.dates import MICROS_PER_SECOND, seconds_between
from pacelake.partitioning import RangePartitioner, partition_by_timestamp
from pacelake.sources.activity_feed import parse_activities
from pacelake.sources.deliveries import DELIVERY_ORDER, accepted
from pacelake.sources.tables import reads_documents
from pacelake.streaming.runner import start_stream
from pacelake.warehouse import Warehouse

DELIVERY_PAIRS_TABLE = "live.delivery_pairs"
ARRIVALS_TABLE = "state.delivery_arrivals"
MAX_WAIT_SECONDS = 30 * 60

_SLOT_KEYS = ["slot", "activity_id"]


@reads_documents
def keep_delivery_pairs(
    warehouse: Warehouse,
    activity_deliveries: DataFrame,
    sensor_deliveries: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per accepted activity delivery, with the first sensor response in the next 30 minutes."""
    slot = floor(unix_seconds("fetched_at") / MAX_WAIT_SECONDS)
    delivery_columns = ["activity_id", *DELIVERY_ORDER]
    activity_arrivals = accepted(parse_activities(activity_deliveries)).select(
        *delivery_columns, lit(False).alias("is_sensor"), slot.alias("slot")
    )
    # A response can match activities in its own slot or the previous one, so replicate it to both.
    sensor_arrivals = sensor_deliveries.select(
        *delivery_columns, lit(True), explode(array(slot, slot - 1))
    )
    arrivals = activity_arrivals.union(sensor_arrivals)
    tables = {
        ARRIVALS_TABLE: (arrivals.schema, RangePartitioner("slot", least_bits=7)),
        DELIVERY_PAIRS_TABLE: (
            _match_deliveries(arrivals).schema,
            partition_by_timestamp("fetched_at"),
        ),
    }
    return start_stream(
        warehouse, "delivery_pairs", arrivals, _apply_batch, tables, interval
    )


def _apply_batch(warehouse: Warehouse, arrived: DataFrame) -> None:
    warehouse.insert_missing(
        ARRIVALS_TABLE, arrived.distinct(), ["slot", "is_sensor", "delivery_id"]
    )
    slot_arrivals = warehouse.lookup(ARRIVALS_TABLE, arrived.select(*_SLOT_KEYS))
    warehouse.upsert(
        DELIVERY_PAIRS_TABLE, _match_deliveries(slot_arrivals), DELIVERY_ORDER
    )


def _match_deliveries(arrivals: DataFrame) -> DataFrame:
    """Find the next response with a descending window over each slot's distinct timestamps, avoiding a range join."""
    join_keys = [*_SLOT_KEYS, "fetched_at"]
    lookahead_window = (
        Window.partitionBy(*_SLOT_KEYS)
        .orderBy(desc("fetched_at"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_responses = (
        arrivals.groupBy(*join_keys)
        .agg(F.min(when(col("is_sensor"), struct(*DELIVERY_ORDER))).alias("response"))
        .withColumn("response", F.min("response").over(lookahead_window))
    )
    wait_micros = unix_micros("response.fetched_at") - unix_micros("fetched_at")
    match = when(wait_micros <= MAX_WAIT_SECONDS * MICROS_PER_SECOND, col("response"))
    return (
        arrivals.filter(~col("is_sensor"))
        .join(next_responses, join_keys)
        .select(
            "delivery_id",
            "activity_id",
            "fetched_at",
            match["delivery_id"].alias("stream_delivery_id"),
            seconds_between("fetched_at", match["fetched_at"]).alias("wait_seconds"),
        )
    )
