"""Summarize recorded GPS tracks and decode route polylines, which cover activities without a track."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    conv,
    count,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    reverse,
    shiftright,
    when,
)

from pacelake.functions.geo import great_circle_km, is_gps_fix
from pacelake.functions.measures import is_valid_reading, total
from pacelake.operators.blocks import (
    BLOCK_KEYS,
    across_blocks_window,
    with_block,
    within_block_window,
)

# A polyline varint has up to six continuation characters followed by one terminating character.
_MAX_VARINT_CHARS = 7
_VARINT_PATTERN = r"[_-~]{0,6}+[?-^]"
_UNITS_PER_DEGREE = 100_000

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_POINT_COLUMNS = [*_COORDINATE_COLUMNS, "altitude"]


def filter_gps_fixes(raw_streams: DataFrame) -> DataFrame:
    """Return the samples with a valid GPS fix."""
    return raw_streams.filter(is_gps_fix(col("latitude"), col("longitude")))


def summarize_tracks(raw_streams: DataFrame) -> DataFrame:
    """Compute each track's distance, elevation gain and bounding box.

    Aggregates within time blocks first, then adds the steps that cross block boundaries.
    """
    previous_block_end = [
        lag(f"last_{name}").over(across_blocks_window()) for name in _POINT_COLUMNS
    ]
    block_start = [col(f"first_{name}") for name in _POINT_COLUMNS]
    return (
        _aggregate_track_blocks(filter_gps_fixes(raw_streams))
        .withColumns(_step_metrics(previous_block_end, block_start))
        .groupBy("activity_id")
        .agg(
            F.sum("points").alias("point_count"),
            (total("inner_km") + total("step_km")).alias("track_km"),
            (total("inner_climb_m") + total("rise_m")).alias("climb_m"),
            F.min("south").alias("min_latitude"),
            F.max("north").alias("max_latitude"),
            F.min("west").alias("min_longitude"),
            F.max("east").alias("max_longitude"),
        )
    )


def decode_route_points(raw_activities: DataFrame) -> DataFrame:
    """Decode each activity's polyline into numbered points. Malformed polylines produce no rows.

    Polylines are shuffled while still compactly encoded, so the running sums only need a sort within each partition.
    """
    polyline = col("map_polyline")
    encoded_deltas = [
        regexp_extract_all(
            polyline, lit(f"({_VARINT_PATTERN})({_VARINT_PATTERN})"), group
        ).alias(axis)
        for group, axis in enumerate(_COORDINATE_COLUMNS, start=1)
    ]
    cumulative_window = (
        Window.partitionBy("activity_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        raw_activities.filter(
            polyline.rlike(rf"\A(?:{_VARINT_PATTERN}{_VARINT_PATTERN})++\z")
        )
        .repartition("activity_id")
        .select(
            "activity_id",
            posexplode(arrays_zip(*encoded_deltas)).alias("position", "step"),
        )
        .withColumns(
            {axis: _decode_varint(col(f"step.{axis}")) for axis in _COORDINATE_COLUMNS}
        )
        .select(
            "activity_id",
            (col("position") + 1).alias("point_no"),
            *(
                (F.sum(axis).over(cumulative_window) / _UNITS_PER_DEGREE).alias(axis)
                for axis in _COORDINATE_COLUMNS
            ),
        )
    )


def _aggregate_track_blocks(gps_fixes: DataFrame) -> DataFrame:
    """Aggregate track metrics per time block, including each block's first and last point."""
    altitude = col("altitude")
    previous_point = [lag(name).over(within_block_window()) for name in _POINT_COLUMNS]
    return (
        with_block(gps_fixes)
        .withColumn("altitude", when(is_valid_reading(altitude), altitude))
        .withColumns(
            _step_metrics(previous_point, [col(name) for name in _POINT_COLUMNS])
        )
        .groupBy(*BLOCK_KEYS)
        .agg(
            count("*").alias("points"),
            F.sum("step_km").alias("inner_km"),
            F.sum("rise_m").alias("inner_climb_m"),
            F.min("latitude").alias("south"),
            F.max("latitude").alias("north"),
            F.min("longitude").alias("west"),
            F.max("longitude").alias("east"),
            *(
                min_by(name, "time_offset").alias(f"first_{name}")
                for name in _POINT_COLUMNS
            ),
            *(
                max_by(name, "time_offset").alias(f"last_{name}")
                for name in _POINT_COLUMNS
            ),
        )
    )


def _step_metrics(start: list[Column], end: list[Column]) -> dict[str, Column]:
    """Return the distance and elevation gain between two points, each given as latitude, longitude and altitude."""
    return {
        "step_km": great_circle_km(*start[:2], *end[:2]),
        "rise_m": greatest(end[2] - start[2], lit(0.0)),
    }


def _decode_varint(encoded: Column) -> Column:
    """Decode a zigzag varint: five bits per character, least significant first, with the sign in the lowest bit."""
    # Pack the characters into a single long, since extracting bytes is much cheaper than slicing a string.
    packed = conv(F.hex(reverse(encoded)), 16, 10).cast("long")
    char_codes = [shiftright(packed, 8 * i) % 256 for i in range(_MAX_VARINT_CHARS)]
    zigzag = sum(
        greatest(code - ord("?"), lit(0)) % 32 * 32**i
        for i, code in enumerate(char_codes)
    )
    return shiftright(zigzag, 1).bitwiseXOR(-(zigzag % 2))
