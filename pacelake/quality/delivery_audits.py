"""Data quality audits for payloads from the activity service."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    inline,
    is_variant_null,
    lit,
    map_entries,
    map_from_arrays,
    size,
    transform,
    transform_values,
    when,
)

from pacelake.session import materialize
from pacelake.sources.activity_feed import SPLITS_KEY, SUMMARY_KEYS, lap_index_of
from pacelake.sources.deliveries import with_parsed_fields
from pacelake.sources.gear_feed import GEAR_KEYS
from pacelake.sources.sensor_feed import BASE_MEASURES

LOADED_KEYS = {
    "activity": [*SUMMARY_KEYS, SPLITS_KEY],
    "stream": ["time", *BASE_MEASURES.values()],
    "gear": GEAR_KEYS,
}


def find_duplicate_keys(activities: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return duplicate keys and their counts within each write batch of accepted payloads.

    Activities are batched by sync run; samples and laps are batched by payload.
    """
    lap_indexes = array_compact(transform(SPLITS_KEY, lap_index_of))
    activity_keys = activities.select(
        "delivery_id", "sync_id", "activity_id"
    ).distinct()
    key_dfs = [
        activity_keys.select(lit("activities"), "sync_id", "activity_id", lit(0)),
        _get_duplicate_candidates(recordings, "streams", col("time")),
        _get_duplicate_candidates(activities, "laps", lap_indexes),
    ]
    columns = ["target", "batch_id", "activity_id", "sub_key"]
    key_counts = (
        reduce(DataFrame.union, key_dfs)
        .toDF(*columns)
        .groupBy(*columns)
        .agg(count("*").alias("copies"))
    )
    return key_counts.filter(col("copies") > 1)


def compute_field_coverage(**feeds: DataFrame) -> DataFrame:
    """Count the well-formed payloads containing each top-level field per feed, and flag the fields that are loaded."""
    shapes = reduce(
        DataFrame.unionByName,
        (_extract_body_shapes(feed, payloads) for feed, payloads in feeds.items()),
    )
    counts = materialize(shapes.distinct().groupBy("feed", "shape").count())
    # One row per feed, so it is small enough to broadcast.
    totals = counts.groupBy("feed").agg(F.sum("count").alias("deliveries"))
    loaded_keys = map_from_arrays(
        lit(list(LOADED_KEYS)), lit(list(LOADED_KEYS.values()))
    )
    return (
        counts.select("feed", "count", inline("shape").alias("field", "is_null"))
        .groupBy("feed", "field")
        .agg(
            F.sum("count").alias("present_count"),
            F.sum(when(col("is_null"), col("count")).otherwise(0)).alias("null_count"),
        )
        .join(broadcast(totals), "feed")
        .withColumn("present_share", col("present_count") / col("deliveries"))
        .withColumn("loaded", array_contains(loaded_keys[col("feed")], col("field")))
        .drop("deliveries")
    )


def _get_duplicate_candidates(
    payloads: DataFrame, target: str, sub_keys: Column
) -> DataFrame:
    """Explode only the key arrays that contain duplicates, which avoids shuffling most payloads."""
    key_arrays = payloads.select(
        "delivery_id", "activity_id", sub_keys.alias("sub_keys")
    )
    candidates = key_arrays.filter(
        size(array_distinct("sub_keys")) < size("sub_keys")
    ).distinct()
    return candidates.select(
        lit(target), "delivery_id", "activity_id", explode("sub_keys")
    )


def _extract_body_shapes(feed: str, payloads: DataFrame) -> DataFrame:
    """Reduce each payload body to its keys and null flags before any shuffle."""
    parsed = with_parsed_fields(payloads, "map<string, variant>").filter(
        col("fields").isNotNull()
    )
    shape = map_entries(
        transform_values("fields", lambda _, value: is_variant_null(value))
    )
    return parsed.select(lit(feed).alias("feed"), "delivery_id", shape.alias("shape"))
