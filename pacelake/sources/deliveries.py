"""Shared parsing and validation helpers for the three API response feeds.

A delivery is one response: a JSON `body` plus its sync run, athlete and fetch time. Each feed's parser keeps
every delivery and adds a rejection `reason`, which is null if the delivery is valid.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    from_json,
    json_array_length,
    lit,
    when,
)

from pacelake.functions.columns import evaluate_once
from pacelake.schemas import to_ddl

ENVELOPE_COLUMNS = ["delivery_id", "sync_id", "athlete_id", "fetched_at"]
DELIVERY_ORDER = ["fetched_at", "delivery_id"]

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def latest_first() -> list[Column]:
    return [desc(name) for name in DELIVERY_ORDER]


def with_parsed_fields(deliveries: DataFrame, body_type: str) -> DataFrame:
    """Parse `body` into a `fields` struct or map, which is null unless the body is exactly one valid JSON object."""
    # Spark ignores trailing content after a JSON value. A malformed body may still parse when wrapped in an object
    # or in an array, but only a single complete value parses in both.
    is_single_value = json_array_length(concat(lit("["), col("body"), lit("]"))) == 1
    wrapped = concat(lit('{"fields":'), col("body"), lit(',"_complete":true}'))
    parsed = from_json(
        wrapped, f"fields {body_type}, _complete boolean, _corrupt string", _STRICT_JSON
    )
    parsed_deliveries = deliveries.withColumn(
        "_parsed", evaluate_once(when(is_single_value, parsed))
    )
    is_valid = col("_parsed._complete") & col("_parsed._corrupt").isNull()
    return parsed_deliveries.withColumn(
        "fields", when(is_valid, col("_parsed.fields"))
    ).drop("_parsed")


def variant_struct(keys: Iterable[str], **nested_types: str) -> str:
    """Build the DDL for a struct with `keys` as variant fields, which distinguish a missing key from a JSON `null`."""
    return f"struct<{to_ddl({**dict.fromkeys(keys, 'variant'), **nested_types})}>"


def cast_variant_fields(fields: Column, types: Mapping[str, str]) -> dict[str, Column]:
    """Cast the fields of a `variant_struct` to their declared types."""
    return {key: fields[key].try_cast(data_type) for key, data_type in types.items()}


def verdict(reason: Column) -> list[Column]:
    """Return the rejection `reason` column and a `body` column populated only for rejected deliveries."""
    return [reason.alias("reason"), when(reason.isNotNull(), col("body")).alias("body")]


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed deliveries that passed validation."""
    return parsed.filter(col("reason").isNull()).drop("reason", "body")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed deliveries that failed validation, with the rejection reason and raw body."""
    return parsed.filter(col("reason").isNotNull()).select(
        *ENVELOPE_COLUMNS, "reason", "body"
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by `delivery_id`, preferably after parsing. Each map task shuffles at most one row per delivery."""
    return deliveries.dropDuplicates(["delivery_id"])
