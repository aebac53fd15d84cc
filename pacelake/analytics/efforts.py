"""Find the fastest segment of a given distance within each run.

Recorded distance is not monotonic, so an effort is any pair of samples at least the target distance apart, which a
window frame cannot express. Recordings are also unbounded in size, so a whole run cannot go to a single task.
The search therefore uses two passes.

The coarse pass reads only the minimum- and maximum-distance samples of each time block. If an effort exists between
two blocks, one also exists between these samples. If the best coarse effort lasts g whole blocks, the true best must
therefore end in its starting block, or g or g + 1 blocks later. The exact pass then searches all samples of each block
together with only those candidate blocks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    zeroifnull,
)

from pacelake.functions.measures import to_decimetres, is_valid_reading
from pacelake.operators.blocks import (
    BLOCK_BITS,
    BLOCK_KEYS,
    get_partitioned_samples,
    with_block,
)
from pacelake.operators.groups import with_group_aggregates
from pacelake.session import cached, materialize, portable

TARGETS_M = (1000, 5000, 10000)

_SEARCH_KEYS = ["activity_id", "search"]
_SPAN_SCHEMA = pa.schema(
    {
        "activity_id": pa.int64(),
        "target_m": pa.int32(),
        "span": pa.int64(),
        "start": pa.int32(),
    }
)


def best_efforts(
    runs: DataFrame, raw_streams: DataFrame, targets_m: Sequence[int] = TARGETS_M
) -> DataFrame:
    """Return the best time, its earliest start offset and a personal record flag per run and target distance."""
    distance = col("distance")
    run_samples = get_partitioned_samples(
        raw_streams.filter(is_valid_reading(distance)), runs
    )
    samples = with_block(run_samples).withColumn("reached", to_decimetres(distance))
    with cached(_find_candidate_block_lags(samples, targets_m)) as block_lags:
        # Populate the cache so Spark knows whether it is small enough to broadcast and avoid shuffling the samples.
        block_lags.count()
        best_spans = _search_blocks(samples, block_lags, targets_m)
        efforts = materialize(
            best_spans.join(runs.select("activity_id", "athlete_id"), "activity_id")
        )
    seconds = col("best.span")
    return with_group_aggregates(
        efforts, ["athlete_id", "target_m"], col("activity_id"), record=F.min(seconds)
    ).select(
        "activity_id",
        "target_m",
        "athlete_id",
        seconds.alias("best_seconds"),
        col("best.start").alias("start_offset"),
        (seconds == col("record")).alias("is_record"),
    )


def _find_candidate_block_lags(
    samples: DataFrame, targets_m: Sequence[int]
) -> DataFrame:
    """For each block of a multi-block recording, return the lags to the blocks whose search groups must include it."""
    extremes = [
        struct(
            agg_fn("reached").alias("reached"),
            agg_by_fn("time_offset", "reached").alias("time_offset"),
        )
        for agg_fn, agg_by_fn in ((F.min, min_by), (F.max, max_by))
    ]
    blocks = materialize(
        samples.groupBy(*BLOCK_KEYS)
        .agg(array(*extremes).alias("extremes"))
        .withColumn(
            "has_others", count("*").over(Window.partitionBy("activity_id")) > 1
        )
        .filter("has_others")
    )
    coarse_samples = blocks.select(
        "activity_id", lit(0).alias("search"), inline("extremes")
    )
    span_blocks = shiftright("span", BLOCK_BITS)
    lags = (
        _find_shortest_spans(coarse_samples, targets_m)
        .withColumn("lag", explode(array(lit(0), span_blocks, span_blocks + 1)))
        .groupBy("activity_id")
        .agg(collect_set("lag").alias("lags"))
    )
    return blocks.select(*BLOCK_KEYS).join(lags, "activity_id")


def _search_blocks(
    samples: DataFrame, block_lags: DataFrame, targets_m: Sequence[int]
) -> DataFrame:
    """Search each block with its candidate blocks and return the `best` span and start per activity and target."""
    search_samples = (
        samples.join(block_lags, BLOCK_KEYS, "left")
        .withColumn("lag", explode_outer("lags"))
        .withColumn("search", col("block") - zeroifnull("lag"))
    )
    spans = _find_shortest_spans(search_samples, targets_m)
    return spans.groupBy("activity_id", "target_m").agg(
        F.min(struct("span", "start")).alias("best")
    )


def _find_shortest_spans(samples: DataFrame, targets_m: Sequence[int]) -> DataFrame:
    """Return the shortest `span` in seconds and its earliest `start` per activity, `search` group and target reached.

    Search groups are bounded in size: either two samples per block of one activity, or all samples of a few blocks.
    """

    @portable
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_starts in _align_batches_to_searches(batches):
            times, distances = (
                batch[name].to_numpy() for name in ("time_offset", "reached")
            )
            lengths = np.diff(group_starts, append=len(batch))
            goals = distances + np.array(targets_m)[:, None] * 10
            for target, ends in zip(
                targets_m,
                _find_goal_indices(distances, goals, int(lengths.max())),
                strict=True,
            ):
                reaches_target = ends < np.repeat(group_starts + lengths, lengths)
                spans = np.where(
                    reaches_target,
                    times.take(ends, mode="clip").astype(float) - times,
                    np.inf,
                )
                is_shortest = reaches_target & (
                    spans
                    == np.repeat(np.minimum.reduceat(spans, group_starts), lengths)
                )
                shortest = np.flatnonzero(is_shortest)
                best = shortest[
                    np.unique(
                        group_starts.searchsorted(shortest, "right"), return_index=True
                    )[1]
                ]
                columns = [
                    batch["activity_id"].take(best),
                    np.full(len(best), target),
                    spans[best],
                    times[best],
                ]
                yield pa.record_batch(columns, _SPAN_SCHEMA.names).cast(_SPAN_SCHEMA)

    partitioned_samples = samples.select(
        *_SEARCH_KEYS, "time_offset", "reached"
    ).repartition(*_SEARCH_KEYS)
    sorted_samples = partitioned_samples.sortWithinPartitions(
        *_SEARCH_KEYS, "time_offset"
    )
    return sorted_samples.mapInArrow(
        search_partition, "activity_id long, target_m int, span long, start int"
    )


def _align_batches_to_searches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no search group is split, yielding each batch with its group start indices."""
    buffer = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        activity, search = (rows[name].to_numpy() for name in _SEARCH_KEYS)
        group_starts = np.flatnonzero(
            np.append(
                True, (activity[1:] != activity[:-1]) | (search[1:] != search[:-1])
            )
        )
        buffer = [rows.slice(group_starts[-1])]
        if len(group_starts) > 1:
            yield rows.slice(0, group_starts[-1]), group_starts[:-1]
    for rows in buffer:
        yield rows, np.zeros(1, int)


def _find_goal_indices(
    distances: np.ndarray, goals: np.ndarray, max_lookahead: int
) -> np.ndarray:
    """For each sample's goal distance in each row of `goals`, return the index of the next sample that reaches it.

    If none does within `max_lookahead`, the index is beyond that limit or the last sample. Distance is not monotonic,
    so this uses vectorized binary lifting over a sparse table, skipping ranges whose maximum is below the goal.
    """
    range_max = [np.append(distances, np.inf)]
    while (length := 2 ** (len(range_max) - 1)) * 2 <= max_lookahead:
        range_max.append(
            np.maximum(
                range_max[-1],
                np.append(range_max[-1][length:], np.full(length, np.inf)),
            )
        )
    indices = np.tile(np.arange(1, len(distances) + 1), (len(goals), 1))
    for level in reversed(range(len(range_max))):
        indices += (range_max[level][indices] < goals) * 2**level
    return indices
