"""Bronze tables and the steps that merge accepted deliveries into them. The calling job is responsible for committing.

Each value is versioned by the delivery that set it, so a late-arriving delivery never overwrites a newer one's values,
in either batch or streaming jobs.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, bool_or, col, count, lit, size, struct

from pacelake.models.catalog import get_table_name
from pacelake.operators import merge
from pacelake.operators.groups import (
    join_skewed,
    bucket_position,
    with_group_aggregates,
)
from pacelake.partitioning import BY_ACTIVITY, BY_GEAR
from pacelake.schemas import (
    ACTIVITY_FIELDS,
    BRONZE_KEYS,
    GEAR_FIELDS,
    LAP_MEASURES,
    SAMPLE_MEASURES,
    TABLE_SCHEMAS,
    to_ddl,
)
from pacelake.sources.activity_feed import API_SOURCE, SPLITS_KEY, explode_laps
from pacelake.sources.deliveries import DELIVERY_ORDER
from pacelake.sources.gear_feed import get_first_gear_per_sync
from pacelake.sources.sensor_feed import BASE_MEASURES, explode_samples
from pacelake.sources.tables import InputFolder
from pacelake.warehouse import Warehouse

_VERSION_TYPE = "struct<fetched_at: timestamp, delivery_id: bigint>"
_SAMPLE_KEYS = BRONZE_KEYS["raw_streams"]


def create_tables(warehouse: Warehouse, names: Iterable[str] = BRONZE_KEYS) -> None:
    """Create the bronze tables if they do not exist."""
    for name in names:
        _create_table(warehouse, name)


def adopt_tables(
    warehouse: Warehouse, inputs: InputFolder, names: Iterable[str] = BRONZE_KEYS
) -> None:
    """Initialize missing tables from an input folder. Its files are read in place and must not be modified."""
    for name in names:
        _create_table(warehouse, name, inputs.path_of(name))


def read_table(
    warehouse: Warehouse, name: str, keys: DataFrame | None = None
) -> DataFrame:
    """Read the declared columns of a bronze table, optionally filtered to the rows that match `keys`."""
    df = (
        warehouse.read(get_table_name(name))
        if keys is None
        else warehouse.lookup(get_table_name(name), keys)
    )
    return df.drop(merge.VERSIONS_COLUMN)


def apply_patches(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    build_patches: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert into a bronze table, updating only the columns set by the patches built from `source`.

    Callers should cache `source`: it is read to find the affected partitions before the much larger patches are built.
    """
    keys = BRONZE_KEYS[name]

    def update(existing: DataFrame) -> DataFrame:
        # Most rows in a partition belong to other activities or gear, so they skip the outer join and its shuffle.
        matched, unmatched = (
            existing.join(source.select(keys[0]), keys[0], how)
            for how in ("semi", "anti")
        )
        return unmatched.unionByName(
            merge.apply_patches(matched, build_patches(source), keys)
        )

    warehouse.merge(get_table_name(name), source, keys, update)


def activity_patches(activities: DataFrame) -> DataFrame:
    """Build activity patches from the columns that each delivery flags as supplied."""
    supplied = _get_supplied_flags(ACTIVITY_FIELDS) | _mark_all_supplied(
        "athlete_id", "ingested_at"
    )
    return merge.reduce_to_patches(
        activities, BRONZE_KEYS["raw_activities"], _delivery_version(), supplied
    )


def sync_run_patches(activities: DataFrame) -> DataFrame:
    """Build activity patches that set every column supplied in the sync run, using null where a delivery omits one."""
    run_flags = struct(
        *(
            bool_or(flag).alias(name)
            for name, flag in _get_supplied_flags(ACTIVITY_FIELDS).items()
        )
    )
    # Deduplicate first, since duplicates of a delivery would all get the same salt.
    deliveries = activities.drop(SPLITS_KEY).distinct()
    flagged = with_group_aggregates(
        deliveries, ["sync_id"], col("delivery_id"), supplied_in_run=run_flags
    )
    return activity_patches(flagged.withColumn("supplied", col("supplied_in_run")))


def lap_patches(activities: DataFrame) -> DataFrame:
    """Build lap patches from the splits, setting only the measures supplied by each delivery."""
    laps = explode_laps(activities)
    return merge.reduce_to_patches(
        laps,
        BRONZE_KEYS["raw_laps"],
        _delivery_version(),
        _get_supplied_flags(LAP_MEASURES),
        "element_no",
    )


def sample_patches(
    recordings: DataFrame, measures: dict[str, str] = BASE_MEASURES
) -> DataFrame:
    """Build sample patches for the measure series present in each delivery. `recordings` is read several times.

    Only activities with multiple deliveries or repeated time offsets can have duplicate keys, so the rest skip
    aggregation.
    """
    metadata = {"source": lit(API_SOURCE), "ingested_at": col("fetched_at")}
    supplied = _get_supplied_flags(measures) | _mark_all_supplied(*metadata)
    has_dup_times = size(array_distinct("time")) < size("time")
    activities = recordings.groupBy("activity_id").agg(
        ((count("*") > 1) | bool_or(has_dup_times)).alias("meet")
    )
    conflicting_ids = activities.filter("meet").drop("meet")
    unique_samples, conflicting_samples = (
        explode_samples(
            join_skewed(recordings, conflicting_ids, ["activity_id"], how), measures
        ).withColumns(metadata)
        for how in ("anti", "semi")
    )
    deduplicated = merge.reduce_to_patches(
        conflicting_samples, _SAMPLE_KEYS, _delivery_version(), supplied, "sample_no"
    )
    return merge.as_patches(
        unique_samples, _SAMPLE_KEYS, _delivery_version(), supplied
    ).union(deduplicated)


def track_patches(samples: DataFrame) -> DataFrame:
    """Build sample patches that overwrite every measure present anywhere in the track, regardless of stored version."""
    measure_flags = struct(*((count(name) > 0).alias(name) for name in SAMPLE_MEASURES))
    flagged = with_group_aggregates(
        samples, ["activity_id"], bucket_position("time_offset"), supplied=measure_flags
    )
    supplied = _get_supplied_flags(SAMPLE_MEASURES) | _mark_all_supplied(
        "source", "ingested_at"
    )
    return merge.as_patches(
        flagged, _SAMPLE_KEYS, lit(None).cast(_VERSION_TYPE), supplied
    )


def gear_patches(gear: DataFrame) -> DataFrame:
    """Build gear patches from the fields supplied by each item's first record in each sync run."""
    supplied = _get_supplied_flags(GEAR_FIELDS) | _mark_all_supplied("athlete_id")
    return merge.reduce_to_patches(
        get_first_gear_per_sync(gear),
        BRONZE_KEYS["raw_gear"],
        _delivery_version(),
        supplied,
    )


def _create_table(warehouse: Warehouse, name: str, folder: str | None = None) -> None:
    value_cols = [
        column for column in TABLE_SCHEMAS[name] if column not in BRONZE_KEYS[name]
    ]
    schema = to_ddl(
        TABLE_SCHEMAS[name] | merge.get_versions_schema(value_cols, _VERSION_TYPE)
    )
    warehouse.create(
        get_table_name(name),
        schema,
        BY_GEAR if name == "raw_gear" else BY_ACTIVITY,
        folder,
    )


def _delivery_version() -> Column:
    return struct(*DELIVERY_ORDER)


def _get_supplied_flags(columns: Iterable[str]) -> dict[str, Column]:
    return {name: col(f"supplied.{name}") for name in columns}


def _mark_all_supplied(*columns: str) -> dict[str, Column]:
    return dict.fromkeys(columns, lit(True))
