"""Parse gear responses, each describing one pair of shoes or one bike."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from pacelake.functions.columns import alias_columns
from pacelake.functions.labels import first_matching_label
from pacelake.operators.groups import top_n_per_group
from pacelake.schemas import GEAR_FIELDS
from pacelake.sources.deliveries import (
    DELIVERY_ORDER,
    ENVELOPE_COLUMNS,
    cast_variant_fields,
    variant_struct,
    verdict,
    with_parsed_fields,
)

GEAR_KEYS = ["id", *GEAR_FIELDS]


def parse_gear(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery into the bronze gear columns, with a presence flag for each in `supplied`."""
    fields = col("fields")
    gear_id = fields["id"].try_cast("string")
    reason = first_matching_label(
        [(fields.isNull(), "not_object"), (coalesce(gear_id, lit("")) == "", "no_id")]
    )
    return with_parsed_fields(deliveries, variant_struct(GEAR_KEYS)).select(
        *ENVELOPE_COLUMNS,
        *verdict(reason),
        gear_id.alias("gear_id"),
        *alias_columns(cast_variant_fields(fields, GEAR_FIELDS)),
        struct(*(fields[name].isNotNull().alias(name) for name in GEAR_FIELDS)).alias(
            "supplied"
        ),
    )


def get_first_gear_per_sync(gear: DataFrame) -> DataFrame:
    """Return the earliest accepted delivery for each gear item in each sync run."""
    return top_n_per_group(gear, ["sync_id", "gear_id"], DELIVERY_ORDER)
