"""Normalize device records decoded upstream and convert timestamped points to samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct

from pacelake.functions.dates import seconds_between
from pacelake.functions.geo import normalize_to_degrees, semicircles_to_degrees
from pacelake.operators.groups import bucket_position, with_group_aggregates
from pacelake.schemas import SAMPLE_MEASURES

FIT_SOURCE = "fit"
MAX_OFFSET = 2**31 - 1


def normalize_records(records: DataFrame, always_degrees: bool = False) -> DataFrame:
    """Deduplicate records, apply the warehouse column names and add the offset in seconds from each file's start.

    Positions use `normalize_to_degrees` unless `always_degrees` forces conversion from semicircles. Records that
    have no timestamp or match `exceeds_max_offset` are kept with a null offset.
    """

    def to_degrees(axis: str) -> Column:
        position = col(f"position_{axis}")
        max_position = col(f"greatest_{axis}")
        return (
            semicircles_to_degrees(position)
            if always_degrees
            else normalize_to_degrees(position, max_position)
        )

    with_file_stats = with_group_aggregates(
        records.distinct(),
        ["file_id"],
        bucket_position("record_no"),
        started_at=F.min("recorded_at"),
        greatest_lat=F.max("position_lat"),
        greatest_long=F.max("position_long"),
    )
    return with_file_stats.select(
        "file_id",
        "record_no",
        "recorded_at",
        seconds_between("started_at", "recorded_at")
        .try_cast("int")
        .alias("time_offset"),
        col("heart_rate").alias("heartrate"),
        "cadence",
        to_degrees("lat").alias("latitude"),
        to_degrees("long").alias("longitude"),
        "altitude",
        "speed",
        "distance",
    )


def get_latest_file_points(records: DataFrame) -> DataFrame:
    """Return the timestamped records of each activity's latest file (highest `file_id`) for `points_to_samples`."""
    valid_records = records.filter(
        col("activity_id").isNotNull() & col("recorded_at").isNotNull()
    )
    # Bitwise NOT reverses the id order, so the minimum struct holds the latest file's earliest timestamp.
    file_rank = bitwise_not("file_id").alias("file_rank")
    ranked = with_group_aggregates(
        valid_records,
        ["activity_id"],
        bucket_position("record_no"),
        first=F.min(struct(file_rank, "recorded_at")),
    )
    return ranked.filter(file_rank == col("first.file_rank")).withColumns(
        {
            "started_at": col("first.recorded_at"),
            "point_no": col("record_no"),
            "heartrate": col("heart_rate"),
            "latitude": semicircles_to_degrees(col("position_lat")),
            "longitude": semicircles_to_degrees(col("position_long")),
            "velocity": col("speed"),
            "source": lit(FIT_SOURCE),
        }
    )


def exceeds_max_offset() -> Column:
    """Check whether the offset from `started_at` overflows an int (over 68 years), which indicates a clock error."""
    return seconds_between("started_at", "recorded_at") > MAX_OFFSET


def points_to_samples(points: DataFrame) -> DataFrame:
    """Downsample to one row per activity and whole second since `started_at`, keeping the highest `point_no`.

    Points that have no timestamp or match `exceeds_max_offset` are dropped; jobs report the latter.
    """
    offset = seconds_between("started_at", "recorded_at").try_cast("int")
    last_values = [
        max_by(name, "point_no").cast("double").alias(name) for name in SAMPLE_MEASURES
    ]
    samples = (
        points.withColumn("time_offset", offset)
        .filter(col("time_offset").isNotNull())
        .groupBy("activity_id", "time_offset", "source")
        .agg(*last_values)
    )
    return samples.select("activity_id", "time_offset", *SAMPLE_MEASURES, "source")
