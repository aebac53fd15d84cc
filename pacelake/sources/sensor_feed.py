"""Parse sensor responses, each containing one activity's recording as one array per series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    col,
    from_json,
    get,
    json_object_keys,
    lit,
    map_values,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from pacelake.functions.columns import evaluate_once, alias_columns
from pacelake.functions.labels import first_matching_label
from pacelake.operators.groups import top_n_per_group
from pacelake.schemas import to_ddl
from pacelake.sources.deliveries import (
    ENVELOPE_COLUMNS,
    latest_first,
    verdict,
    with_parsed_fields,
)

# Known API series and their element types. Variants accept any JSON value.
SERIES_TYPES = {
    "time": "int",
    "distance": "double",
    "altitude": "double",
    "heartrate": "double",
    "cadence": "double",
    "velocity_smooth": "double",
    "latlng": "variant",
    "watts": "variant",
    "temp": "variant",
    "moving": "variant",
    "grade_smooth": "variant",
}

# Sample columns mapped to their source series. Positions are loaded only on request.
BASE_MEASURES = {
    "heartrate": "heartrate",
    "cadence": "cadence",
    "altitude": "altitude",
    "distance": "distance",
}
POSITION_MEASURES = {
    "latitude": "latlng",
    "longitude": "latlng",
    "velocity": "velocity_smooth",
}

_LATLNG_INDEX = {"latitude": 0, "longitude": 1}


def parse_recordings(
    deliveries: DataFrame, measures: dict[str, str] = BASE_MEASURES
) -> DataFrame:
    """Parse each delivery into arrays for `time` and each source series in `measures`. Missing series are null.

    Arrays of different lengths cannot be aligned, so any length mismatch rejects the whole delivery.
    """
    body_schema = {
        name: f"struct<data: array<{element_type}>>"
        for name, element_type in SERIES_TYPES.items()
    }
    fields, keys = col("fields"), col("keys")
    with_lengths = (
        with_parsed_fields(deliveries, f"struct<{to_ddl(body_schema)}>")
        .withColumn("keys", evaluate_once(json_object_keys("body")))
        .withColumn("lengths", array_distinct(_get_series_lengths(fields, keys)))
    )
    reason = first_matching_label(
        [
            (fields.isNull(), "not_object"),
            (size("lengths") > 1, "ragged"),
            ((size(keys) > 0) & fields["time"].isNull(), "no_time"),
        ]
    )
    arrays = [
        fields[name]["data"].alias(name) for name in _get_required_series(measures)
    ]
    return with_lengths.select(
        *ENVELOPE_COLUMNS, *verdict(reason), "activity_id", *arrays
    )


def explode_samples(
    recordings: DataFrame, measures: dict[str, str] = BASE_MEASURES
) -> DataFrame:
    """Explode accepted deliveries into one row per sample. `supplied` flags the measures whose series is present."""
    supplied = struct(
        *(col(series).isNotNull().alias(name) for name, series in measures.items())
    )
    arrays = [
        coalesce(col(name), array()).alias(name)
        for name in _get_required_series(measures)
    ]
    delivery_cols = ["delivery_id", "fetched_at", "activity_id", "supplied"]
    sample = col("sample")
    return (
        recordings.withColumn("supplied", supplied)
        .select(
            *delivery_cols, posexplode(arrays_zip(*arrays)).alias("position", "sample")
        )
        .select(
            *delivery_cols,
            (col("position") + 1).alias("sample_no"),
            sample["time"].alias("time_offset"),
            *alias_columns(
                {
                    name: _extract_measure(name, sample[series])
                    for name, series in measures.items()
                }
            ),
        )
    )


def get_latest_positions(recordings: DataFrame) -> DataFrame:
    """Return position and speed per activity and second, from the latest accepted delivery that has positions."""
    latest = top_n_per_group(
        recordings.filter(size("latlng") > 0), ["activity_id"], latest_first()
    )
    samples = explode_samples(latest, POSITION_MEASURES)
    keys = ["activity_id", "time_offset"]
    return samples.groupBy(*keys).agg(
        *(max_by(name, "sample_no").alias(name) for name in POSITION_MEASURES)
    )


def _get_required_series(measures: dict[str, str]) -> list[str]:
    return ["time", *dict.fromkeys(measures.values())]


def _get_series_lengths(fields: Column, keys: Column) -> Column:
    """Return the lengths of all series. The body is reparsed only in the rare case that it has an unknown series."""
    known_lengths = array(*(array_size(fields[name]["data"]) for name in SERIES_TYPES))
    all_series = from_json("body", "map<string, struct<data: array<variant>>>")
    all_lengths = transform(
        map_values(all_series), lambda series: array_size(series["data"])
    )
    has_unknown_series = size(array_except(keys, lit(list(SERIES_TYPES)))) > 0
    return array_compact(when(has_unknown_series, all_lengths).otherwise(known_lengths))


def _extract_measure(name: str, element: Column) -> Column:
    if name not in _LATLNG_INDEX:
        return element
    coordinates = element.try_cast("array<double>")
    return when(size(coordinates) == 2, get(coordinates, _LATLNG_INDEX[name]))
