"""Shared `foreachBatch` runner that writes a stream to the warehouse."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pacelake.partitioning import RangePartitioner
from pacelake.session import cached
from pacelake.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Warehouse, DataFrame], None],
    tables: Mapping[str, tuple[StructType, RangePartitioner]],
    interval: str | None = None,
) -> StreamingQuery:
    """Create any missing `tables`, then start a query that commits each micro-batch's changes atomically.

    Each table is partitioned by its lookup key, so a batch only touches the partitions containing its keys.
    On restart, Spark replays the last batch from the checkpoint stored in the warehouse. Every `apply_batch`
    writes by key, so replays are idempotent. Without an `interval`, the query processes all available data and stops.
    """
    for table, (schema, partitioner) in tables.items():
        warehouse.create(table, schema, partitioner)
    warehouse.commit()

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_warehouse = warehouse.reopen()
        with cached(batch_df):
            apply_batch(batch_warehouse, batch_df)
        batch_warehouse.commit()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/_streams/{name}"
    ).start()
