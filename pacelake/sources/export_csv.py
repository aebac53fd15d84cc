"""Parse an account archive's activity list, a CSV file whose columns vary between archives.

Spark's CSV reader applies one header to all files and cannot read files stored in a table. Each file is therefore
split into records and fields with regular expressions, and its columns are resolved from its own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    get,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_to_timestamp,
    when,
)

from pacelake.functions.columns import evaluate_once, alias_columns
from pacelake.functions.labels import first_matching_label
from pacelake.functions.text import parse_number
from pacelake.sources.archives import explode_records

# Maps CSV header names to output columns.
HEADER_TO_COLUMN = {
    "Activity ID": "activity_id",
    "Activity Name": "name",
    "Activity Type": "sport_type",
    "Activity Date": "start_date",
    "Distance": "distance",
    "Moving Time": "moving_time",
    "Elapsed Time": "elapsed_time",
    "Elevation Gain": "total_elevation_gain",
    "Average Speed": "average_speed",
    "Max Speed": "max_speed",
    "Average Heart Rate": "average_heartrate",
    "Max Heart Rate": "max_heartrate",
    "Average Cadence": "average_cadence",
    "Calories": "calories",
    "Gear": "gear_name",
    "Filename": "file_name",
}
TEXT_COLUMNS = {"name", "sport_type", "start_date", "gear_name", "file_name"}
EXPORT_SOURCE = "bulk_export"

# All quantifiers are possessive, so matching takes linear time and constant stack space for any file size.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?>{_QUOTED_PATTERN}[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\r\n]{_FIELD_PATTERN})*+\z"

_DATE_PATTERN = r"\A[A-Z][a-z]{2} \d\d?, \d{4}, (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M\z"
_DATE_FORMAT = "MMM d, yyyy, h:mm:ss a X"


def decode_exports(files: DataFrame) -> DataFrame:
    """Split each file into `records` and store the header positions of the known columns in `places`."""
    text = ltrim(col("content").cast("string"), lit("\ufeff"))
    error = first_matching_label(
        [
            (text.isNull() | ~text.rlike(r"[^\r\n]"), "empty"),
            (~text.rlike(_FILE_PATTERN), "ends_inside_quotes"),
        ]
    )
    lines = when(
        col("problem").isNull(), regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    )
    header = transform(_fields(get("lines", 0)), _unquote)
    column_positions = array(
        *(array_position("header", name).cast("int") for name in HEADER_TO_COLUMN)
    )
    file_name = (
        col("file_name") if "file_name" in files.columns else lit(None).cast("string")
    )
    return (
        files.withColumn("problem", error)
        .withColumn("lines", evaluate_once(lines))
        .withColumn("header", header)
        .select(
            "file_id",
            "athlete_id",
            "uploaded_at",
            file_name.alias("file_name"),
            column_positions.alias("places"),
            F.slice("lines", 2, array_size("lines")).alias("records"),
            "problem",
        )
    )


def export_rows(decoded: DataFrame) -> DataFrame:
    """Return one typed row per listed activity. Dates remain strings and distances remain in kilometres."""
    values = {
        column: _parse_column(column, _unquote(get("fields", col("places")[index] - 1)))
        for index, column in enumerate(HEADER_TO_COLUMN.values())
    }
    file_name = values.pop("file_name")
    has_id_column = col("places")[list(HEADER_TO_COLUMN).index("Activity ID")] > 0
    return (
        explode_records(decoded, "row_no")
        .withColumn("fields", evaluate_once(_fields(col("record"))))
        .select(
            "file_id",
            "row_no",
            "athlete_id",
            "uploaded_at",
            *alias_columns(values),
            when(has_id_column, EXPORT_SOURCE).alias("source"),
            file_name.alias("file_name"),
        )
    )


def parse_export_date(text: Column) -> Column:
    """Parse a date like `May 3, 2027, 6:10:00 AM` as a UTC timestamp, returning null for any other format."""
    return when(
        text.rlike(_DATE_PATTERN),
        try_to_timestamp(concat(text, lit(" Z")), lit(_DATE_FORMAT)),
    )


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _parse_column(column: str, text: Column) -> Column:
    if column in TEXT_COLUMNS:
        return nullif(text, lit(""))
    return text.try_cast("bigint") if column == "activity_id" else parse_number(text)
