"""Time blocks for processing a very long recording in parallel.

A window partitioned by activity would sort all its samples in one task. Instead, samples are ordered within blocks,
each block is aggregated to a summary, and a second window combines the summaries. An activity has at most one
sample per second and offsets are 32-bit, so a block has at most 16,384 samples and an activity at most
262,144 blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, shiftright

BLOCK_BITS = 14
BLOCK_KEYS = ["activity_id", "block"]


def with_block(samples_df: DataFrame) -> DataFrame:
    """Add `block`, the index of the time block (about 4.5 hours long) that contains each sample."""
    return samples_df.withColumn("block", _block())


def get_partitioned_samples(
    samples_df: DataFrame, activities_df: DataFrame
) -> DataFrame:
    """Return the given activities' samples with a non-null offset, partitioned by block. Reads `samples_df` twice.

    Joining on the activity alone would shuffle a whole recording to one task, which would also run the downstream
    windows. Instead, blocks are filtered by activity and samples are semi-joined to those blocks without a sort.
    """
    blocks_df = with_block(samples_df).select(*BLOCK_KEYS).distinct()
    matched_blocks_df = blocks_df.join(activities_df, "activity_id", "semi").toDF(
        "_activity_id", "_block"
    )
    # Joining on the block expression rather than on a column lets a later `with_block` reuse this shuffle.
    join_condition = (col("activity_id") == col("_activity_id")) & (
        _block() == col("_block")
    )
    return samples_df.join(
        matched_blocks_df.hint("shuffle_hash"), join_condition, "semi"
    )


def within_block_window() -> WindowSpec:
    """Return a window over the samples of each block, ordered by time."""
    return Window.partitionBy(*BLOCK_KEYS).orderBy("time_offset")


def across_blocks_window() -> WindowSpec:
    """Return a window over the block summaries of each activity, ordered by time."""
    return Window.partitionBy("activity_id").orderBy("block")


def _block() -> Column:
    return shiftright("time_offset", BLOCK_BITS)
