"""Jobs that load account archives: their activity lists, track files and device records."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from pacelake.functions.dates import seconds_between
from pacelake.functions.labels import first_matching_label
from pacelake.models.catalog import get_table_name
from pacelake.operators.groups import top_n_per_group, join_skewed
from pacelake.plans import bronze
from pacelake.schemas import BRONZE_KEYS, TABLE_SCHEMAS
from pacelake.session import cached, run_concurrently
from pacelake.sources.archives import FILE_COLUMNS, get_unreadable_files
from pacelake.sources.device_records import (
    exceeds_max_offset,
    points_to_samples,
    get_latest_file_points,
)
from pacelake.sources.export_csv import decode_exports, export_rows, parse_export_date
from pacelake.sources.fit import decode_fit, fit_points
from pacelake.sources.gpx import decode_gpx, gpx_points
from pacelake.sources.tables import reads_documents
from pacelake.warehouse import Warehouse

ROWS_WITHOUT_ID_TABLE = "reports.export_rows_without_id"
LAST_IMPORT_TABLE = "reports.last_import"
TRACK_FILES_TABLE = "reports.track_files"
CLOCK_ERRORS_TABLE = "reports.device_files_with_wild_clocks"

_FILE_KEY = ["source", "file_id"]


class Parser(NamedTuple):
    """Parsing steps for a file format: `decode` returns one row per file, `flatten` one row per record."""

    decode: Callable[[DataFrame], DataFrame]
    flatten: Callable[[DataFrame], DataFrame]


PARSERS = {
    "csv": Parser(decode_exports, export_rows),
    "gpx": Parser(decode_gpx, gpx_points),
    "fit": Parser(decode_fit, fit_points),
}


def get_unreadable_files_table(file_format: str) -> str:
    """Return the name of the table listing the files of this format that the last job could not read."""
    return f"reports.unreadable_{file_format}_files"


@reads_documents
def parse_files(warehouse: Warehouse, file_format: str, files: DataFrame) -> DataFrame:
    """Parse `csv`, `gpx` or `fit` files into a single typed table and report any unreadable files."""
    parser = PARSERS[file_format]
    with cached(parser.decode(files)) as decoded:
        records, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.replace(
                    f"archives.{file_format}", parser.flatten(decoded)
                ),
                lambda: warehouse.replace(
                    get_unreadable_files_table(file_format),
                    get_unreadable_files(decoded),
                ),
            ],
        )
    warehouse.commit()
    return records


@reads_documents
def import_activity_lists(
    warehouse: Warehouse, export_files: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Insert and return the archived activities that are missing from bronze. Existing rows are never updated."""
    bronze.create_tables(warehouse)
    has_id = zeroifnull("activity_id") != 0
    with (
        cached(decode_exports(export_files)) as decoded,
        cached(export_rows(decoded)) as exports,
    ):
        activity_ids = exports.filter(has_id).select("activity_id")
        activities = _as_bronze_activities(
            exports.filter(has_id), bronze.read_table(warehouse, "raw_gear"), now
        )
        missing = activities.join(
            bronze.read_table(warehouse, "raw_activities", activity_ids),
            "activity_id",
            "anti",
        )
        inserted, *_ = run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.replace(LAST_IMPORT_TABLE, missing),
                lambda: warehouse.replace(
                    get_unreadable_files_table("csv"), get_unreadable_files(decoded)
                ),
                lambda: warehouse.replace(
                    ROWS_WITHOUT_ID_TABLE, exports.filter(~has_id)
                ),
            ],
        )
    warehouse.insert_missing(
        get_table_name("raw_activities"), inserted, ["activity_id"]
    )
    warehouse.commit()
    return inserted


@reads_documents
def load_track_files(
    warehouse: Warehouse,
    export_files: DataFrame,
    gpx_files: DataFrame,
    fit_files: DataFrame,
    now: datetime | None = None,
) -> None:
    """Link track files to activities through the activity lists, and merge one file per activity as samples.

    A track updates only the measures for which it has at least one value. The status of every file is reported as in
    `report_track_files`.
    """
    bronze.create_tables(warehouse)
    with _decode_and_report_tracks(
        warehouse, export_files, gpx_files, fit_files
    ) as points:
        with cached(_with_ingested_at(points_to_samples(points), now)) as samples:
            bronze.apply_patches(
                warehouse, "raw_streams", samples, bronze.track_patches
            )
    warehouse.commit()


@reads_documents
def report_track_files(
    warehouse: Warehouse,
    export_files: DataFrame,
    gpx_files: DataFrame,
    fit_files: DataFrame,
) -> DataFrame:
    """Write and return the load status of every track file, without merging any samples.

    `status` is `unreadable` (with a `reason`), `no_points`, `unlinked`, `superseded` (by another file for the activity)
    or `loaded`. A loaded file has the reason `wild_clock` if it has `lost_points` exceeding the maximum time offset.
    """
    with _decode_and_report_tracks(warehouse, export_files, gpx_files, fit_files):
        warehouse.commit()
    return warehouse.read(TRACK_FILES_TABLE)


def load_device_records(
    warehouse: Warehouse, records: DataFrame, now: datetime | None = None
) -> None:
    """Upsert decoded device records into the samples to add positions and speeds to activities.

    Points exceeding the maximum time offset from their file's first point are dropped and reported as `lost_points`.
    """
    bronze.create_tables(warehouse)
    with cached(get_latest_file_points(records)) as points:
        samples = _with_ingested_at(points_to_samples(points), now)
        lost = points.filter(exceeds_max_offset()).groupBy(
            "file_id", "activity_id", "started_at"
        )
        steps = [
            lambda: warehouse.upsert(
                get_table_name("raw_streams"), samples, BRONZE_KEYS["raw_streams"]
            ),
            lambda: warehouse.replace(
                CLOCK_ERRORS_TABLE,
                lost.agg(count_distinct("record_no").alias("lost_points")),
            ),
        ]
        run_concurrently(warehouse.spark, steps)
    warehouse.commit()


@contextmanager
def _decode_and_report_tracks(
    warehouse: Warehouse,
    export_files: DataFrame,
    gpx_files: DataFrame,
    fit_files: DataFrame,
) -> Iterator[DataFrame]:
    """Decode each file once, write the reports, and yield the points of the files selected for loading."""
    with (
        cached(decode_exports(export_files)) as decoded_exports,
        cached(decode_gpx(gpx_files).withColumn("source", lit("gpx"))) as gpx,
        cached(decode_fit(fit_files).withColumn("source", lit("fit"))) as fit,
    ):
        points = (
            fit_points(fit, always_degrees=True)
            .withColumnsRenamed({"record_no": "point_no", "speed": "velocity"})
            .unionByName(gpx_points(gpx), allowMissingColumns=True)
        )
        files = gpx.drop("records").unionByName(fit.drop("records"))
        with cached(
            _classify_track_files(files, points, export_rows(decoded_exports))
        ) as statuses:
            selected_files = statuses.filter(col("status") == "loaded").select(
                *_FILE_KEY, "activity_id", "started_at"
            )
            loaded_points = points.join(selected_files, _FILE_KEY)
            steps = [
                lambda: warehouse.replace(
                    TRACK_FILES_TABLE, _build_track_report(statuses, loaded_points)
                ),
                lambda: warehouse.replace(
                    get_unreadable_files_table("csv"),
                    get_unreadable_files(decoded_exports),
                ),
            ]
            run_concurrently(warehouse.spark, steps)
            yield loaded_points


def _with_ingested_at(samples: DataFrame, now: datetime | None) -> DataFrame:
    return samples.withColumn("ingested_at", lit(now or datetime.now(UTC)))


def _as_bronze_activities(
    exports: DataFrame, raw_gear: DataFrame, now: datetime | None
) -> DataFrame:
    """Convert each activity's latest export row to bronze units. Archives lack gear ids, so look them up by name."""
    latest = top_n_per_group(
        exports, ["activity_id"], [desc("uploaded_at"), desc("file_id"), desc("row_no")]
    )
    gear_ids = raw_gear.groupBy("athlete_id", col("name").alias("gear_name")).agg(
        F.min("gear_id").alias("gear_id")
    )
    conversions = {
        "start_date": parse_export_date(col("start_date")),
        "distance": col("distance") * 1000,
        "moving_time": col("moving_time").try_cast("int"),
        "elapsed_time": col("elapsed_time").try_cast("int"),
        "start_latlng": lit(None).cast("string"),
        "map_polyline": lit(None).cast("string"),
        "ingested_at": lit(now or datetime.now(UTC)),
    }
    with_gear = join_skewed(latest, gear_ids, ["athlete_id", "gear_name"], "left")
    return with_gear.withColumns(conversions).select(*TABLE_SCHEMAS["raw_activities"])


def _classify_track_files(
    files: DataFrame, points: DataFrame, exports: DataFrame
) -> DataFrame:
    """Assign file statuses, selecting one usable file per activity: latest upload, then FIT over GPX, then max id."""
    links = exports.groupBy("athlete_id", "file_name").agg(
        F.min("activity_id").alias("activity_id")
    )
    point_stats = points.groupBy(*_FILE_KEY).agg(
        F.min("recorded_at").alias("started_at"), count("*").alias("point_count")
    )
    enriched = join_skewed(files, links, ["athlete_id", "file_name"], "left").join(
        point_stats, _FILE_KEY, "left"
    )
    priority = [desc("uploaded_at"), (col("source") == "fit").desc(), desc("file_id")]
    selected_files = top_n_per_group(
        enriched.dropna(subset=["activity_id", "started_at"]), ["activity_id"], priority
    )
    status_rules = [
        (col("problem").isNotNull(), "unreadable"),
        (col("started_at").isNull(), "no_points"),
        (col("activity_id").isNull(), "unlinked"),
        (col("is_winner"), "loaded"),
    ]
    flagged = enriched.join(
        selected_files.select(*_FILE_KEY, lit(True).alias("is_winner")),
        _FILE_KEY,
        "left",
    )
    return flagged.withColumn(
        "status", first_matching_label(status_rules, "superseded")
    )


def _build_track_report(statuses: DataFrame, loaded_points: DataFrame) -> DataFrame:
    offset = when(~exceeds_max_offset(), seconds_between("started_at", "recorded_at"))
    load_stats = loaded_points.groupBy(*_FILE_KEY).agg(
        count_distinct(offset).alias("sample_count"),
        count_if(exceeds_max_offset()).alias("lost_points"),
    )
    problem = col("problem")
    reason_rules = [
        *((problem == name, name) for name in ("empty", "not_fit", "cut_off")),
        (problem == "malformed_xml", "bad_xml"),
        (problem.isNotNull(), "corrupt"),
        (col("lost_points") > 0, "wild_clock"),
    ]
    counts = [
        zeroifnull(name).alias(name)
        for name in ("point_count", "sample_count", "lost_points")
    ]
    report_cols = [
        "activity_id",
        "started_at",
        "status",
        first_matching_label(reason_rules).alias("reason"),
        *counts,
    ]
    return statuses.join(load_stats, _FILE_KEY, "left").select(
        "source", *FILE_COLUMNS, *report_cols
    )
