"""Streaming job that counts rejected and incomplete activity deliveries per 15-minute window.

Duplicate rows must count once, but streaming deduplication shuffles all copies of a row to a single task.
Instead, each delivery sets one bit in a bitmap word covering 64 ids. Setting a bit is idempotent, and Spark can
partially aggregate the words before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    lit,
    shiftright,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from pacelake.functions.columns import alias_columns
from pacelake.functions.measures import is_plausible_pace, pace
from pacelake.models.silver import is_valid_run
from pacelake.partitioning import partition_by_timestamp
from pacelake.sources.activity_feed import parse_activities
from pacelake.sources.tables import reads_documents
from pacelake.streaming.runner import start_stream
from pacelake.warehouse import Warehouse

DELIVERY_QUALITY_TABLE = "live.delivery_quality"
WORD_COUNTS_TABLE = "state.delivery_word_counts"

_WORD_KEYS = ["window_start", "word"]


@reads_documents
def monitor_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count each delivery once in its 15-minute event-time window, no matter how late it arrives.

    The bitmap words are kept in Spark's state store. No watermark is set, since it would silently drop late rows.
    """
    is_accepted = col("reason").isNull()
    is_implausible = ~is_plausible_pace(pace(col("moving_time"), col("distance")))
    metric_conditions = {
        "deliveries": lit(True),
        "rejected": ~is_accepted,
        "null_start_date": is_accepted & col("start_date").isNull(),
        "null_sport_type": is_accepted & col("sport_type").isNull(),
        "bad_pace": is_accepted & is_valid_run() & is_implausible,
    }
    bit_mask = expr("shiftleft(1L, int(delivery_id & 63))")
    counts = {
        name: bit_count(bit_or(when(condition, bit_mask).otherwise(0)))
        for name, condition in metric_conditions.items()
    }
    bitmap_counts = (
        parse_activities(deliveries)
        .groupBy(
            window("fetched_at", "15 minutes"),
            shiftright("delivery_id", 6).alias("word"),
        )
        .agg(*alias_columns(counts))
        .select(col("window.start").alias("window_start"), "word", *counts)
    )
    partitioner = partition_by_timestamp("window_start")
    tables = {
        WORD_COUNTS_TABLE: (bitmap_counts.schema, partitioner),
        DELIVERY_QUALITY_TABLE: (
            _aggregate_window_totals(bitmap_counts).schema,
            partitioner,
        ),
    }
    return start_stream(
        warehouse, "delivery_quality", bitmap_counts, _apply_batch, tables, interval
    )


def _apply_batch(warehouse: Warehouse, changed_words: DataFrame) -> None:
    warehouse.upsert(WORD_COUNTS_TABLE, changed_words, _WORD_KEYS)
    bitmap_counts = warehouse.lookup(
        WORD_COUNTS_TABLE, changed_words.select("window_start")
    )
    warehouse.upsert(
        DELIVERY_QUALITY_TABLE,
        _aggregate_window_totals(bitmap_counts),
        ["window_start"],
    )


def _aggregate_window_totals(bitmap_counts: DataFrame) -> DataFrame:
    count_columns = [name for name in bitmap_counts.columns if name not in _WORD_KEYS]
    return bitmap_counts.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
