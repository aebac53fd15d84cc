"""Time in heart-rate zones.

For each sample with a heart rate, the seconds since the previous such sample are attributed to the current
sample's zone. Samples are processed in time blocks, which avoids skew and lets a streaming job recompute only
the blocks that receive late-arriving samples.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when, zeroifnull

from pacelake.functions.labels import first_matching_label
from pacelake.operators.blocks import (
    BLOCK_KEYS,
    across_blocks_window,
    with_block,
    within_block_window,
)
from pacelake.schemas import TABLE_SCHEMAS, to_ddl


class HeartRateZone(NamedTuple):
    """A range in beats per minute. Bounds are inclusive integers, so 144.5 may fall between two zones."""

    zone: str
    min_hr: int
    max_hr: int


# Used when no zone lookup is provided for the warehouse.
DEFAULT_ZONES = [
    HeartRateZone("Z1", 0, 144),
    HeartRateZone("Z2", 145, 157),
    HeartRateZone("Z3", 158, 171),
    HeartRateZone("Z4", 172, 183),
    HeartRateZone("Z5", 184, 220),
]
MAX_ZONES = 256


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a CSV file with a header. Malformed input fails instead of silently dropping zones."""
    return spark.read.csv(
        path,
        to_ddl(TABLE_SCHEMAS["hr_zones"]),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def collect_zones(hr_zones: DataFrame) -> list[HeartRateZone]:
    """Collect the small zone lookup to the driver, so it can be inlined as an expression to avoid a range join."""
    zones = [
        HeartRateZone(*row)
        for row in hr_zones.select(*HeartRateZone._fields).take(MAX_ZONES + 1)
    ]
    if len(zones) > MAX_ZONES:
        raise ValueError(f"The zone lookup has more than {MAX_ZONES} rows")
    return zones


def stg_heartrate_zones(
    raw_streams: DataFrame, zones: list[HeartRateZone]
) -> DataFrame:
    """Compute the seconds spent in each zone per activity."""
    return merge_zone_blocks(zone_blocks(heartrate_samples(raw_streams), zones))


def heartrate_samples(raw_streams: DataFrame) -> DataFrame:
    """Select samples with a non-null heart rate. NaN samples are kept, but their seconds count towards no zone."""
    return raw_streams.filter(col("heartrate").isNotNull()).select(
        "activity_id", "time_offset", "heartrate"
    )


def zone_blocks(samples_df: DataFrame, zones: list[HeartRateZone]) -> DataFrame:
    """Aggregate within-block seconds and boundary offsets per activity, block and zone (null if unmatched).

    `opening_offset` is set only for the zone of the block's first sample, whose duration depends on the previous block.
    """
    offset = col("time_offset")
    previous_offset = col("previous_offset")
    zone = first_matching_label(
        [
            (col("heartrate").between(min_hr, max_hr), name)
            for name, min_hr, max_hr in zones
        ]
    )
    return (
        with_block(samples_df)
        .withColumn(
            "previous_offset", lag(offset).over(within_block_window()).cast("long")
        )
        .groupBy(*BLOCK_KEYS, zone.alias("zone"))
        .agg(
            F.sum(offset - previous_offset).alias("inner_seconds"),
            F.max(when(previous_offset.isNull(), offset)).alias("opening_offset"),
            F.max(offset).cast("long").alias("last_offset"),
        )
    )


def merge_zone_blocks(blocks_df: DataFrame) -> DataFrame:
    """Attribute the gap since the previous block to each block's first sample, then sum per activity and zone."""
    previous_block_end = F.max("last_offset").over(
        across_blocks_window().rangeBetween(Window.unboundedPreceding, -1)
    )
    seconds = zeroifnull("inner_seconds") + zeroifnull(
        col("opening_offset") - previous_block_end
    )
    return (
        blocks_df.withColumn("seconds", seconds)
        .filter(col("zone").isNotNull() & (col("seconds") > 0))
        .groupBy("activity_id", "zone")
        .agg(F.sum("seconds").alias("seconds_in_zone"))
    )
