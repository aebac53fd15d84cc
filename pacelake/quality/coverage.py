"""Sensor coverage metrics for each recording.

A dropout is a sequence of consecutive samples without a valid heart rate. Dropouts are first measured within each
time block. One that reaches the end of a block is then carried into later blocks until the next valid reading.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    row_number,
    when,
    zeroifnull,
)

from pacelake.functions.measures import is_valid_reading
from pacelake.operators.blocks import (
    BLOCK_KEYS,
    across_blocks_window,
    with_block,
    within_block_window,
)


def sensor_coverage(raw_streams: DataFrame) -> DataFrame:
    """Compute the longest time gap, valid reading counts and heart rate dropouts for each recording."""
    preceding_blocks = across_blocks_window().rowsBetween(Window.unboundedPreceding, -1)
    samples_before = col("samples_before")
    carryover = col("carried_dropout")
    last_reading_no = zeroifnull(
        F.max(samples_before + col("last_reading_no")).over(preceding_blocks)
    )
    continues_dropout = (carryover > 0) & (col("opening_dropout") > 0)
    return (
        _compute_block_coverage(raw_streams)
        .withColumn(
            "samples_before", zeroifnull(F.sum("samples").over(preceding_blocks))
        )
        .withColumns(
            {
                "carried_dropout": samples_before - last_reading_no,
                "opening_gap": col("first_offset")
                - F.max("last_offset").over(preceding_blocks),
            }
        )
        .groupBy("activity_id")
        .agg(
            F.sum("samples").alias("sample_count"),
            (F.max("last_offset") - F.min("first_offset")).alias("span_seconds"),
            F.max(greatest("longest_gap", "opening_gap")).alias("longest_gap_seconds"),
            F.sum("heartrate_samples").alias("heartrate_samples"),
            F.sum("position_samples").alias("position_samples"),
            (F.sum("dropouts") - count_if(continues_dropout)).alias("dropout_count"),
            F.max(
                greatest("longest_dropout", carryover + col("opening_dropout"))
            ).alias("longest_dropout_samples"),
        )
    )


def _compute_block_coverage(raw_streams: DataFrame) -> DataFrame:
    """Compute coverage per time block, including the boundary values needed to merge dropouts across blocks."""
    offset = col("time_offset").cast("long")
    sample_no = col("sample_no")
    has_heartrate = col("has_heartrate")
    reading_no = when(has_heartrate, sample_no)
    running_window = within_block_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    consecutive_missing = col("missed_in_a_row")
    return (
        with_block(raw_streams)
        .withColumns(
            {
                "has_heartrate": is_valid_reading(col("heartrate")),
                "has_position": is_valid_reading(col("latitude"))
                & is_valid_reading(col("longitude")),
            }
        )
        .withColumns(
            {
                "sample_no": row_number().over(within_block_window()),
                "gap": offset - lag("time_offset").over(within_block_window()),
            }
        )
        .withColumn(
            "missed_in_a_row",
            sample_no - zeroifnull(F.max(reading_no).over(running_window)),
        )
        .groupBy(*BLOCK_KEYS)
        .agg(
            count("*").alias("samples"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.max("gap").alias("longest_gap"),
            count_if(has_heartrate).alias("heartrate_samples"),
            count_if("has_position").alias("position_samples"),
            count_if(consecutive_missing == 1).alias("dropouts"),
            F.max(consecutive_missing).alias("longest_dropout"),
            count_if(consecutive_missing == sample_no).alias("opening_dropout"),
            F.max(reading_no).alias("last_reading_no"),
        )
    )
