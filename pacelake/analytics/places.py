"""Spatial hotspots: clusters of activity start locations and grid cells with the most GPS samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    get,
)

from pacelake.analytics.tracks import filter_gps_fixes
from pacelake.functions.columns import evaluate_once
from pacelake.functions.geo import is_valid_position, map_cell
from pacelake.operators.components import connected_components
from pacelake.operators.groups import join_skewed
from pacelake.session import materialize

START_CELLS_PER_DEGREE = 1000
MIN_STARTS_OF_BUSY_CELL = 3
SAMPLE_CELLS_PER_DEGREE = 100
MIN_SHARE_OF_BUSY_CELL = 0.002

_JSON_NUMBER = r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*"
# Cell ids are `y * _CELL_ROW_STRIDE + x`. The stride exceeds the global grid width, so row ends are never adjacent.
_CELL_ROW_STRIDE = 1_000_000


def cluster_start_places(raw_activities: DataFrame) -> DataFrame:
    """Cluster adjacent busy cells into places, each identified by its southernmost, then westernmost cell."""
    visits = materialize(
        _extract_start_cells(raw_activities).groupBy("node", "athlete_id").count()
    )
    busy = (
        visits.groupBy("node")
        .agg(F.sum("count").alias("starts"))
        .filter(col("starts") >= MIN_STARTS_OF_BUSY_CELL)
    )
    node = col("node")
    neighbours = array(
        node + 1,
        node + _CELL_ROW_STRIDE - 1,
        node + _CELL_ROW_STRIDE,
        node + _CELL_ROW_STRIDE + 1,
    )
    edges = busy.select(node, explode(neighbours).alias("neighbour")).join(
        busy.select(node.alias("neighbour")), "neighbour", "semi"
    )
    places = busy.join(connected_components(edges), "node", "left").select(
        "node", coalesce("component", "node").alias("place")
    )
    cell_y = F.round(F.min("node") / _CELL_ROW_STRIDE).cast("long")
    return (
        join_skewed(visits, places, ["node"])
        .groupBy("place")
        .agg(
            cell_y.cast("int").alias("cell_y"),
            (F.min("node") - cell_y * _CELL_ROW_STRIDE).cast("int").alias("cell_x"),
            count_distinct("node").alias("cell_count"),
            F.sum("count").alias("activity_count"),
            count_distinct("athlete_id").alias("athlete_count"),
        )
        .drop("place")
    )


def find_busy_map_cells(
    raw_streams: DataFrame, min_share: float = MIN_SHARE_OF_BUSY_CELL
) -> DataFrame:
    """Return the grid cells that contain at least `min_share` of all GPS samples.

    A runner stays in a cell for minutes, so map-side aggregation already reduces the shuffle by orders of
    magnitude, which allows exact counts instead of a sketch.
    """
    cell_y, cell_x = (
        map_cell(col(axis), SAMPLE_CELLS_PER_DEGREE)
        for axis in ("latitude", "longitude")
    )
    cells = filter_gps_fixes(raw_streams).groupBy(
        cell_y.alias("cell_y"), cell_x.alias("cell_x")
    )
    counts = cells.agg(count("*").alias("sample_count"))
    counts_with_total = counts.withColumn(
        "total_samples", counts.agg(F.sum("sample_count")).scalar()
    )
    return counts_with_total.filter(
        col("sample_count") / col("total_samples") >= min_share
    )


def _extract_start_cells(raw_activities: DataFrame) -> DataFrame:
    latlng_json = col("start_latlng")
    latitude = get("position", 0)
    longitude = get("position", 1)
    cell_y, cell_x = (
        map_cell(axis, START_CELLS_PER_DEGREE).cast("long")
        for axis in (latitude, longitude)
    )
    return (
        raw_activities.filter(
            latlng_json.rlike(rf"\A\s*\[{_JSON_NUMBER},{_JSON_NUMBER}\]\s*\z")
        )
        .withColumn("position", evaluate_once(from_json(latlng_json, "array<double>")))
        .filter(is_valid_position(latitude, longitude))
        .select("athlete_id", (cell_y * _CELL_ROW_STRIDE + cell_x).alias("node"))
    )
