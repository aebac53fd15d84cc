"""Builders for small test input tables. All rows built here are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pacelake.models.catalog import Models
from pacelake.models.zones import DEFAULT_ZONES
from pacelake.periods import STORED_AS_OF
from pacelake.ready_made import QUERIES
from pacelake.schemas import TABLE_SCHEMAS, as_struct, to_ddl
from pacelake.sources.tables import InputFolder
from tests.comparing import assert_same_rows, run_reference_sql


class InputFolderBuilder(InputFolder):
    """An input folder populated by tests. Each `add` writes a new file, which streams pick up as new data."""

    @classmethod
    def empty(cls, spark, path):
        folder = cls(spark, str(path))
        for table in TABLE_SCHEMAS:
            folder.add(table)
        return folder

    def add(self, table, *rows):
        table_dir = Path(self.path) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(as_struct(to_ddl(TABLE_SCHEMAS[table])))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
        return self

    def add_zones(self):
        return self.add("hr_zones", *(zone._asdict() for zone in DEFAULT_ZONES))

    def models(self, as_of=STORED_AS_OF):
        return Models.over_folder(self.spark, self.path, as_of)

    def query(self, name):
        return QUERIES[name](self.spark, self.path)

    def checked(self, name):
        """Run a query, assert that it matches its reference SQL, and return the result."""
        result = self.query(name)
        assert_same_rows(result, run_reference_sql(self.path, name))
        return result


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def run(activity_id, start="2027-05-10 08:00", **columns):
    """Build an activity row, defaulting to a valid 10 km road run by athlete 1 at 5 min/km."""
    return {
        "activity_id": activity_id,
        "athlete_id": 1,
        "name": "Morning loop",
        "sport_type": "Run",
        "start_date": at(start) if start else None,
        "distance": 10_000.0,
        "moving_time": 3000,
        "average_heartrate": 150.0,
        "average_cadence": 85.0,
        "gear_id": "g1",
        "ingested_at": at("2027-05-19 02:00"),
        **columns,
    }


def sample(activity_id, time_offset, **columns):
    return {
        "activity_id": activity_id,
        "time_offset": time_offset,
        "ingested_at": at("2027-05-19 02:00"),
        **columns,
    }


def make_gear(gear_id, name, **columns):
    return {"gear_id": gear_id, "athlete_id": 1, "name": name, **columns}


def make_delivery(delivery_id, body, minute=0, **columns):
    """Build a delivery fetched `minute` minutes into 2027-05-21. A dict body is serialized to JSON."""
    return {
        "delivery_id": delivery_id,
        "sync_id": delivery_id,
        "athlete_id": 1,
        "fetched_at": at("2027-05-21") + timedelta(minutes=minute),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **columns,
    }


def make_recording(delivery_id, activity_id, minute=0, **series):
    body = {name: {"data": data} for name, data in series.items()}
    return make_delivery(delivery_id, body, minute, activity_id=activity_id)


def make_run_body(activity_id, start="2027-05-10T08:00:00Z", **overrides):
    """Build the response body corresponding to a `run` row."""
    defaults = {
        key: value
        for key, value in run(0).items()
        if key not in ("activity_id", "athlete_id", "ingested_at")
    }
    return {"id": activity_id, **defaults, "start_date": start, **overrides}


def make_upload(file_id, content, file_name="track", **columns):
    metadata = {"file_id": file_id, "athlete_id": 1, "uploaded_at": at("2027-05-01")}
    return {**metadata, "file_name": file_name, "content": content, **columns}


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def simulate_executor_loss(spark):
    """Simulate losing every executor by dropping all shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
