"""Register the warehouse in the Spark catalog, so models can be queried in SQL by names like `gold.fct_activities`.

Each model is a view over the table's current directories or, for silver models, over the bronze tables. Views are
replaced atomically and old directories are retained, so a view is always readable. With a metastore, the views
persist across sessions.
"""

from collections.abc import Mapping
from functools import partial
from os.path import commonprefix

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pacelake.functions.labels import DEFAULT_WORKOUT, WORKOUT_KEYWORDS
from pacelake.models.catalog import LAYER_BY_TABLE, TABLES_BY_LAYER, get_table_name
from pacelake.models.silver import RUN_SPORTS
from pacelake.operators.blocks import BLOCK_BITS
from pacelake.operators.merge import VERSIONS_COLUMN
from pacelake.session import run_concurrently
from pacelake.warehouse import Warehouse

_PACE_SQL = (
    "CASE WHEN distance > 0 THEN try_divide(moving_time / 60D, distance / 1000D) END"
)
_WORKOUT_RULES = " ".join(
    f"WHEN name RLIKE '(?i){'|'.join(keywords)}' THEN '{label}'"
    for label, keywords in WORKOUT_KEYWORDS.items()
)

# Catalog views are stored as SQL text, so these duplicate the logic in `silver` and `zones`. A test checks parity.
SILVER_VIEWS = {
    "stg_activities": f"""
        SELECT activity_id, athlete_id, name, sport_type,
               CASE {_WORKOUT_RULES} ELSE '{DEFAULT_WORKOUT}' END AS workout_type,
               start_date, distance / 1000D AS distance_km, moving_time, elapsed_time,
               total_elevation_gain AS elevation_m, {_PACE_SQL} AS avg_pace_min_per_km, average_heartrate, max_heartrate,
               average_cadence * 2 AS average_cadence, calories, gear_id, start_latlng, map_polyline, source,
               ingested_at
        FROM bronze.raw_activities
        WHERE sport_type IN {RUN_SPORTS} AND distance > 0 AND moving_time > 0
          AND average_heartrate IS NOT NULL AND average_cadence IS NOT NULL AND gear_id IS NOT NULL
    """,
    "stg_gps_points": """
        SELECT activity_id, time_offset, latitude, longitude, altitude, velocity, distance AS cumulative_distance_m,
               source, ingested_at
        FROM bronze.raw_streams
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    """,
    "stg_splits": f"""
        SELECT activity_id, lap_index, distance / 1000D AS lap_distance_km, elapsed_time, moving_time,
               {_PACE_SQL} AS pace_min_per_km, average_heartrate, max_heartrate, average_cadence
        FROM bronze.raw_laps
    """,
    "stg_heartrate_zones": f"""
        WITH samples AS (
            SELECT activity_id, bigint(time_offset) AS second, shiftright(time_offset, {BLOCK_BITS}) AS block, heartrate
            FROM bronze.raw_streams
            WHERE heartrate IS NOT NULL
        ), paired AS (
            SELECT *, lag(second) OVER (PARTITION BY activity_id, block ORDER BY second) AS previous FROM samples
        ), blocks AS (
            SELECT activity_id, block, zone, sum(second - previous) AS inner_seconds,
                   max(second) FILTER (WHERE previous IS NULL) AS opening_second, max(second) AS last_second
            FROM paired LEFT JOIN lookups.hr_zones ON heartrate BETWEEN min_hr AND max_hr
            GROUP BY activity_id, block, zone
        ), credited AS (
            SELECT activity_id, zone, zeroifnull(inner_seconds) + zeroifnull(opening_second - max(last_second) OVER (
                PARTITION BY activity_id ORDER BY block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )) AS seconds
            FROM blocks
        )
        SELECT activity_id, zone, sum(seconds) AS seconds_in_zone
        FROM credited
        WHERE zone IS NOT NULL AND seconds > 0
        GROUP BY activity_id, zone
    """,
}


class StatementError(ValueError):
    """Raised when a SQL statement is malformed or references an unknown table, column or parameter."""


def attach_warehouse(warehouse: Warehouse) -> None:
    """Register views for all models and sources of a built warehouse, as of the commit it was opened at."""
    spark = warehouse.spark
    stored_tables = [
        get_table_name(name)
        for name, layer in LAYER_BY_TABLE.items()
        if layer != "silver"
    ]
    # Generate all queries first, so an unbuilt warehouse fails before any view is replaced.
    table_views = {
        table: _build_select_sql(warehouse, table) for table in stored_tables
    }
    for layer in TABLES_BY_LAYER:
        database_path = f"{warehouse.location}/_catalog/{layer}".replace(
            "\\", "\\\\"
        ).replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{database_path}'")
    for views in (
        table_views,
        {get_table_name(name): query for name, query in SILVER_VIEWS.items()},
    ):
        statements = (
            f"CREATE OR REPLACE VIEW {name} AS {query}" for name, query in views.items()
        )
        run_concurrently(
            spark, [partial(spark.sql, statement) for statement in statements]
        )


def run_statement(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL, binding each `:name` to a date, number, string or list literal. Values are never parsed as SQL."""
    try:
        return spark.sql(
            statement,
            args={name: lit(value) for name, value in (parameters or {}).items()},
        )
    except AnalysisException as error:
        raise StatementError(
            f"{error.getMessage()}\nThe statement was: {statement}"
        ) from error


def _build_select_sql(warehouse: Warehouse, table: str) -> str:
    """Build a table's SELECT with explicit casts, since Spark would infer an adopted table's partition column types."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in warehouse.schema(table)
        if field.name != VERSIONS_COLUMN
    }
    queries = []
    for condition, paths in warehouse.folders(table):
        base_path = commonprefix(paths).rpartition("/")[0]
        path_glob = f"{base_path}/{{{','.join(path[len(base_path) + 1 :] for path in paths)}}}".replace(
            "`", "``"
        )
        columns = ", ".join(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        queries.append(f"SELECT {columns} FROM parquet.`{path_glob}` WHERE {condition}")
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    return " UNION ALL ".join(queries) or f"SELECT {null_columns} WHERE false"
