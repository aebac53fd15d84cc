"""Helpers for applying Python functions to DataFrames in Arrow batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema

from pacelake.schemas import as_struct

T = TypeVar("T")

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_FIELD = 64


def broadcast_initializer(
    spark: SparkSession, initializer: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast `initializer` and its closure. Return a getter that runs it once per worker process for a job."""
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(initializer)})

    def get_or_create() -> T:
        # Each worker process has its own copy of the broadcast value and releases it when it moves to another job.
        if "made" not in broadcast.value:
            broadcast.value["made"] = pickle.loads(broadcast.value["make"])()
        return broadcast.value["made"]

    return get_or_create


def with_batch_udf(
    df: DataFrame,
    name: str,
    return_type: str,
    initializer: Callable[[], Callable[..., pa.Array]],
    *inputs: Column,
) -> DataFrame:
    """Add or replace a column using an Arrow UDF. `initializer` runs once per worker and returns the batch function."""
    get_batch_func = broadcast_initializer(df.sparkSession, initializer)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield get_batch_func()(*batch.flatten())

    input_struct = struct(
        *(column.alias(f"input{index}") for index, column in enumerate(inputs))
    )
    return _limit_batch_size(df).withColumn(
        name, arrow_udf(compute, return_type)(input_struct)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It yields output batches as mappings of column name to values."""
    arrow_schema = to_arrow_schema(as_struct(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(dict(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return _limit_batch_size(df).mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, streaming input and output rows as tuples."""
    column_names = as_struct(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for chunk in chunk_by_weight(func(rows), _estimate_row_bytes, BATCH_BYTES):
            yield dict(zip(column_names, zip(*chunk, strict=True), strict=True))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Call `func` with each group's key and a sorted iterator over its rows, excluding the key columns.

    Unlike `applyInArrow`, this avoids loading a whole group into memory and the overhead of one batch per group.
    """
    n_keys = len(keys)

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            yield from func(key, (row[n_keys:] for row in group))

    partitioned = (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )
    ordered = partitioned.sortWithinPartitions(*keys, *order_by).select(
        *keys, *df.drop(*keys).columns
    )
    return map_rows(ordered, process_groups, schema)


def chunk_by_weight(
    items: Iterable, weight_func: Callable[..., int], limit: int
) -> Iterator[list]:
    """Yield lists of consecutive items, flushing each once its total weight reaches or exceeds `limit`."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_func(item)
        if weight >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def _estimate_row_bytes(row: tuple) -> int:
    return _BYTES_PER_FIELD * len(row) + sum(
        len(value) for value in row if isinstance(value, (bytes, str))
    )


def _limit_batch_size(df: DataFrame) -> DataFrame:
    """Lower the Arrow batch size unless already set, as text processing uses many times the input size in memory."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return df
