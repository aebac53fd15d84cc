"""Parse activity responses, each containing one activity's summary and kilometre splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    exists,
    lit,
    posexplode,
    struct,
    try_variant_get,
)

from pacelake.functions.columns import alias_columns
from pacelake.functions.labels import first_matching_label
from pacelake.operators.groups import top_n_per_group
from pacelake.schemas import ACTIVITY_FIELDS, LAP_MEASURES, TABLE_SCHEMAS
from pacelake.sources.deliveries import (
    ENVELOPE_COLUMNS,
    latest_first,
    cast_variant_fields,
    variant_struct,
    verdict,
    with_parsed_fields,
)

SUMMARY_KEYS = ["id", "activity_id", "type", "map", *ACTIVITY_FIELDS]
SPLITS_KEY = "splits_metric"
SPLITS_TYPE = f"array<{variant_struct(['split', 'lap_index', *LAP_MEASURES])}>"
API_SOURCE = "api"
DEFAULT_SYNC_LIMIT = 5


def parse_activities(deliveries: DataFrame, with_splits: bool = False) -> DataFrame:
    """Parse each delivery into the bronze activity columns, with a presence flag for each in `supplied`.

    If a column has two source keys, the preferred key takes precedence whenever it is present, even if null.
    Splits make up most of the payload, so they are only parsed when `with_splits` is set.
    """
    nested_types = {SPLITS_KEY: SPLITS_TYPE} if with_splits else {}
    fields = col("fields")
    raw_values = {name: fields[name] for name in ACTIVITY_FIELDS} | {
        "sport_type": coalesce(fields["sport_type"], fields["type"]),
        "map_polyline": coalesce(
            try_variant_get(fields["map"], "$.summary_polyline", "variant"),
            fields["map_polyline"],
        ),
        "source": coalesce(fields["source"], lit(API_SOURCE).cast("variant")),
    }
    activity_id = coalesce(fields["id"], fields["activity_id"]).try_cast("bigint")
    reason = first_matching_label(
        [(fields.isNull(), "not_object"), (coalesce(activity_id, lit(0)) == 0, "no_id")]
    )
    return with_parsed_fields(
        deliveries, variant_struct(SUMMARY_KEYS, **nested_types)
    ).select(
        *ENVELOPE_COLUMNS,
        *verdict(reason),
        activity_id.alias("activity_id"),
        *(
            value.try_cast(ACTIVITY_FIELDS[name]).alias(name)
            for name, value in raw_values.items()
        ),
        col("fetched_at").alias("ingested_at"),
        struct(
            *(value.isNotNull().alias(name) for name, value in raw_values.items())
        ).alias("supplied"),
        *(fields[key].alias(key) for key in nested_types),
    )


def deduplicate_activities(activities: DataFrame) -> DataFrame:
    """Return one bronze row per activity, with all values taken from its latest accepted delivery."""
    return top_n_per_group(activities, ["activity_id"], latest_first()).select(
        *TABLE_SCHEMAS["raw_activities"]
    )


def get_recent_activities_per_athlete(
    activities: DataFrame, limit: int = DEFAULT_SYNC_LIMIT
) -> DataFrame:
    """Return each athlete's `limit` most recent activities by start date, with null dates sorted last."""
    return top_n_per_group(
        activities,
        ["athlete_id"],
        [desc_nulls_last("start_date"), desc("activity_id")],
        limit,
    )


def lap_index_of(split: Column) -> Column:
    """Return the lap index from the `split` key if present, even if null, and otherwise from `lap_index`."""
    return coalesce(split["split"], split["lap_index"]).try_cast("int")


def explode_laps(activities: DataFrame) -> DataFrame:
    """Explode accepted deliveries, parsed using `with_splits`, into one row per split that has a lap index.

    `supplied` flags the measures present in any indexed split of the same delivery.
    """

    def is_supplied(measure: str) -> Column:
        return exists(
            SPLITS_KEY,
            lambda split: split[measure].isNotNull() & lap_index_of(split).isNotNull(),
        )

    delivery_cols = ["delivery_id", "fetched_at", "activity_id", "supplied"]
    split = col("split")
    return (
        activities.withColumn(
            "supplied",
            struct(*(is_supplied(name).alias(name) for name in LAP_MEASURES)),
        )
        .select(*delivery_cols, posexplode(SPLITS_KEY).alias("position", "split"))
        .select(
            *delivery_cols,
            (col("position") + 1).alias("element_no"),
            lap_index_of(split).alias("lap_index"),
            *alias_columns(cast_variant_fields(split, LAP_MEASURES)),
        )
        .filter(col("lap_index").isNotNull())
    )
