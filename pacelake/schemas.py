"""Schemas for the bronze tables and their sources, and the bronze primary keys."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

# Activity fields provided by the activity service. Distances are in metres and durations in seconds.
ACTIVITY_FIELDS = {
    "name": "string",
    "sport_type": "string",
    "start_date": "timestamp",
    "distance": "double",
    "moving_time": "int",
    "elapsed_time": "int",
    "total_elevation_gain": "double",
    "average_speed": "double",
    "max_speed": "double",
    "average_heartrate": "double",
    "max_heartrate": "double",
    "average_cadence": "double",
    "calories": "double",
    "gear_id": "string",
    "start_latlng": "string",
    "map_polyline": "string",
    "source": "string",
}
SAMPLE_MEASURES = {
    "heartrate": "double",
    "cadence": "double",
    "latitude": "double",
    "longitude": "double",
    "altitude": "double",
    "velocity": "double",
    "distance": "double",
}
LAP_MEASURES = {
    "distance": "double",
    "elapsed_time": "int",
    "moving_time": "int",
    "average_speed": "double",
    "average_heartrate": "double",
    "max_heartrate": "double",
    "average_cadence": "double",
}
GEAR_FIELDS = {
    "name": "string",
    "distance": "double",
    "brand_name": "string",
    "model_name": "string",
    "retired": "boolean",
}

_SENDER_FIELDS = {"delivery_id": "bigint", "sync_id": "bigint", "athlete_id": "bigint"}
_RESPONSE_FIELDS = {"fetched_at": "timestamp", "body": "string"}
_UPLOAD_FIELDS = {
    "file_id": "bigint",
    "athlete_id": "bigint",
    "uploaded_at": "timestamp",
}

TABLE_SCHEMAS = {
    "raw_activities": {
        "activity_id": "bigint",
        "athlete_id": "bigint",
        **ACTIVITY_FIELDS,
        "ingested_at": "timestamp",
    },
    "raw_streams": {
        "activity_id": "bigint",
        "time_offset": "int",
        **SAMPLE_MEASURES,
        "source": "string",
        "ingested_at": "timestamp",
    },
    "raw_laps": {"activity_id": "bigint", "lap_index": "int", **LAP_MEASURES},
    "raw_gear": {"gear_id": "string", "athlete_id": "bigint", **GEAR_FIELDS},
    "hr_zones": {"zone": "string", "min_hr": "int", "max_hr": "int"},
    "activity_payloads": {**_SENDER_FIELDS, **_RESPONSE_FIELDS},
    "stream_payloads": {**_SENDER_FIELDS, "activity_id": "bigint", **_RESPONSE_FIELDS},
    "gear_payloads": {**_SENDER_FIELDS, **_RESPONSE_FIELDS},
    "export_files": {**_UPLOAD_FIELDS, "content": "string"},
    "gpx_files": {**_UPLOAD_FIELDS, "file_name": "string", "content": "string"},
    "fit_files": {**_UPLOAD_FIELDS, "file_name": "string", "content": "binary"},
    "fit_records": {
        "file_id": "bigint",
        "record_no": "int",
        "activity_id": "bigint",
        "recorded_at": "timestamp",
        "heart_rate": "int",
        "cadence": "int",
        "position_lat": "bigint",
        "position_long": "bigint",
        "altitude": "double",
        "speed": "double",
        "distance": "double",
    },
}
TABLE_SCHEMAS["activity_edits"] = {
    "edit_id": "bigint",
    **TABLE_SCHEMAS["raw_activities"],
}

BRONZE_KEYS = {
    "raw_activities": ["activity_id"],
    "raw_streams": ["activity_id", "time_offset"],
    "raw_laps": ["activity_id", "lap_index"],
    "raw_gear": ["gear_id"],
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
