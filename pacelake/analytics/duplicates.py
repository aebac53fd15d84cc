"""Detect duplicate activities uploaded from multiple devices.

Two uploads match if they belong to the same athlete and have nearly the same start time and distance.
Pairwise comparison within a time window would be quadratic for a burst of duplicates. Instead, uploads are bucketed
into a grid of time slots and distance bands, sized so that all uploads in a cell match and any other matches are in
adjacent cells. One sorted sweep per pair of adjacent cells then determines whether the two are connected.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from pacelake.functions.dates import MICROS_PER_SECOND
from pacelake.functions.measures import to_decimetres
from pacelake.operators.components import connected_components
from pacelake.operators.groups import with_group_aggregates
from pacelake.session import materialize

MAX_START_GAP_SECONDS = 120
MIN_DISTANCE_PERCENT = 95

# (slot, band) offsets from a cell to the cells it is compared with, including itself. Each pair is visited once.
_NEIGHBOUR_OFFSETS = [(0, 0), (1, 0), (-1, 1), (0, 1), (1, 1)]
_GRID_CELL_KEYS = ["athlete_id", "slot", "length"]


def find_duplicate_groups(raw_activities: DataFrame) -> DataFrame:
    """Return transitively matching uploads with their duplicate group. The smallest id is treated as the original."""
    uploads = materialize(_find_candidate_uploads(raw_activities))
    # Uploads with the same athlete, slot and length are interchangeable, so collapse them into a single node.
    nodes = uploads.groupBy(*_GRID_CELL_KEYS).agg(
        F.min("activity_id").alias("node"),
        count("*").alias("uploads"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
    )
    labelled_nodes = nodes.join(
        connected_components(_build_edges(nodes)), "node", "left"
    )
    groups = with_group_aggregates(
        labelled_nodes.withColumn("component", coalesce("component", "node")),
        ["component"],
        col("node"),
        group_id=F.min("node"),
        group_size=F.sum("uploads"),
    )
    is_duplicate = (col("activity_id") != col("group_id")).alias("is_duplicate")
    members = uploads.join(groups.filter(col("group_size") > 1), _GRID_CELL_KEYS)
    return members.select(
        "activity_id", "athlete_id", "group_id", "group_size", is_duplicate
    )


def _find_candidate_uploads(raw_activities: DataFrame) -> DataFrame:
    """Return uploads whose athlete has another upload in the same or an adjacent slot; no others can match."""
    uploads = raw_activities.filter(
        col("start_date").isNotNull() & (col("distance") > 0)
    ).select(
        "activity_id",
        "athlete_id",
        unix_micros("start_date").alias("start"),
        floor(unix_seconds("start_date") / MAX_START_GAP_SECONDS).alias("slot"),
        to_decimetres(col("distance")).alias("length"),
    )
    slot = col("slot")
    candidate_slots = (
        uploads.select("athlete_id", explode(array(slot - 1, slot)).alias("slot"))
        .groupBy("athlete_id", "slot")
        .count()
        .filter(col("count") > 1)
        .select("athlete_id", explode(array(slot, slot + 1)).alias("slot"))
    )
    return uploads.join(candidate_slots, ["athlete_id", "slot"], "semi")


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Build at most five edges per node, giving the same connected components as the full pairwise match graph."""
    length = col("length")
    # log(0) is undefined and a length of 0 matches no other length, so assign it an isolated sentinel band.
    band = coalesce(floor(log(length) / math.log(100 / MIN_DISTANCE_PERCENT)), lit(-2))
    sweep_roles = [
        struct(
            lit(offset_index).alias("step"),
            lit(is_source).alias("is_source"),
            (col("slot") + slot_offset * is_source).alias("target_slot"),
            (col("band") + band_offset * is_source).alias("target_band"),
        )
        for offset_index, (slot_offset, band_offset) in enumerate(_NEIGHBOUR_OFFSETS)
        for is_source in (True, False)
    ]
    # With this sort order, the source nodes preceding a target are exactly those long enough to match it.
    is_source = col("is_source")
    sweep_window = (
        Window.partitionBy("athlete_id", "target_slot", "target_band", "step")
        .orderBy(
            (length * when(is_source, 100).otherwise(MIN_DISTANCE_PERCENT)).desc(),
            is_source.desc(),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pairs = (
        nodes.withColumn("band", band)
        .select("*", inline(array(*sweep_roles)))
        .withColumns(
            {
                "neighbour": F.min(when(is_source, col("node"))).over(sweep_window),
                "earliest_source": F.min(when(is_source, col("first_start"))).over(
                    sweep_window
                ),
                "latest_source": F.max(when(is_source, col("last_start"))).over(
                    sweep_window
                ),
            }
        )
    )
    gap = greatest(
        col("first_start") - col("latest_source"),
        col("earliest_source") - col("last_start"),
    )
    return pairs.filter(
        ~is_source & (gap <= MAX_START_GAP_SECONDS * MICROS_PER_SECOND)
    ).select("node", "neighbour")
