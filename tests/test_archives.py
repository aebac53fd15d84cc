"""Test parsing and loading of account archives. All malformed files in this module are synthetic."""

import csv
import io
import random
import struct
from datetime import datetime, timedelta

import pytest

from pacelake.periods import SYNCED_AS_OF
from pacelake.plain_sql import statement
from pacelake.plans import archives, bronze, queries, workflows
from pacelake.sources.device_records import normalize_records
from pacelake.sources.fit import has_valid_checksum
from tests.builders import at, run, sample, make_gear, read_table_rows, make_upload
from tests.comparing import assert_same_rows, records, run_sql, values
from tests.plain_archives import (
    FIT_EPOCH_DATETIME,
    try_convert,
    bitwise_crc,
    make_fit_definition,
    make_fit_file,
    read_export,
    read_fit,
    read_gpx,
)

REPORT_COLUMNS = (
    "activity_id",
    "status",
    "reason",
    "point_count",
    "sample_count",
    "lost_points",
)


def gpx(*points):
    return f'<gpx xmlns="urn:test" xmlns:x="urn:sensors"><trk><trkseg>{"".join(points)}</trkseg></trk></gpx>'


def point(inner_xml=""):
    return f'<trkpt lat="1" lon="2">{inner_xml}</trkpt>'


def make_timed_point(second, heartrate):
    return point(
        f"<time>2027-05-01T00:00:{second}Z</time><extensions><hr>{heartrate}</hr></extensions>"
    )


@pytest.mark.parametrize(
    ("query", "table", "read"),
    [
        (queries.export_csv_parse, "export_files", read_export),
        (queries.gpx_parse, "gpx_files", read_gpx),
        (queries.fit_file_parse, "fit_files", read_fit),
    ],
)
def test_parsers_match_reference_readers(spark, data_dir, query, table, read):
    assert_same_rows(
        query(spark, data_dir),
        [row for file in read_table_rows(data_dir, table) for row in read(file)],
    )


def test_imported_activities_match_reference_import(spark, data_dir):
    existing_ids = {
        row["activity_id"] for row in read_table_rows(data_dir, "raw_activities")
    }
    all_gear = sorted(
        read_table_rows(data_dir, "raw_gear"),
        key=lambda gear: gear["gear_id"],
        reverse=True,
    )
    gear_ids = {
        (gear["athlete_id"], gear["name"]): gear["gear_id"]
        for gear in all_gear
        if gear["name"]
    }
    files = sorted(
        read_table_rows(data_dir, "export_files"),
        key=lambda file: (file["uploaded_at"], file["file_id"]),
    )
    latest_by_activity = {
        row["activity_id"]: row for file in files for row in read_export(file)
    }
    imported_df = queries.bulk_export_import(spark, data_dir)
    expected = [
        {name: row.get(name) for name in imported_df.columns}
        | {
            "start_date": try_convert(
                lambda text: datetime.strptime(text, "%b %d, %Y, %I:%M:%S %p"),
                row["start_date"],
            ),
            "distance": try_convert(lambda km: km * 1000, row["distance"]),
            "moving_time": try_convert(int, row["moving_time"]),
            "elapsed_time": try_convert(int, row["elapsed_time"]),
            "gear_id": gear_ids.get((row["athlete_id"], row["gear_name"])),
        }
        for activity_id, row in latest_by_activity.items()
        if activity_id and activity_id not in existing_ids
    ]
    assert_same_rows(imported_df, expected)


def test_loaded_tracks_match_reference_load(spark, data_dir):
    export_rows = [
        row
        for file in read_table_rows(data_dir, "export_files")
        for row in read_export(file)
    ]
    export_rows = sorted(
        (row for row in export_rows if row["activity_id"] is not None),
        key=lambda row: -row["activity_id"],
    )
    activity_by_file = {
        (row["athlete_id"], row["file_name"]): row["activity_id"] for row in export_rows
    }
    tracks = [
        (file, "gpx", read_gpx(file)) for file in read_table_rows(data_dir, "gpx_files")
    ]
    tracks += [
        (file, "fit", read_fit(file, always_degrees=True))
        for file in read_table_rows(data_dir, "fit_files")
    ]
    tracks.sort(
        key=lambda track: (
            track[0]["uploaded_at"],
            track[1] == "fit",
            track[0]["file_id"],
        )
    )
    latest_tracks, expected = {}, {}
    for file, source, points in tracks:
        if timed_points := [record for record in points if record["recorded_at"]]:
            latest_tracks[
                activity_by_file.get((file["athlete_id"], file["file_name"]))
            ] = (source, timed_points)
    latest_tracks.pop(None, None)
    for activity_id, (source, timed_points) in latest_tracks.items():
        start = min(record["recorded_at"] for record in timed_points)
        for record in timed_points:
            offset = (record["recorded_at"] - start) // timedelta(seconds=1)
            measures = (
                "heartrate",
                "cadence",
                "latitude",
                "longitude",
                "altitude",
                "distance",
            )
            expected[activity_id, offset] = {
                name: try_convert(float, record.get(name)) for name in measures
            } | {
                "activity_id": activity_id,
                "time_offset": offset,
                "velocity": record.get("speed"),
                "source": source,
            }
    assert_same_rows(queries.track_files_load(spark, data_dir), expected.values())


def test_csv_parser_handles_quoting_blank_lines_and_short_rows(folder, warehouse):
    long_name = 'a "very", long\r\nname ' * 5000
    escaped_name = long_name.replace('"', '""')
    content = f'\ufeff\r\n"Activity Name",Distance,Activity ID,Distance\r\n"{escaped_name}","7,25",1,7250\r\n\r\n'
    folder.add(
        "export_files",
        make_upload(1, content + ' 5" C:\\ ,8.5,x,8500\n""\n,,3,,surplus'),
        make_upload(2, "Gear\nshoe\n"),
        make_upload(3, "Activity ID\n"),
        make_upload(4, 'Activity ID,Gear\n1,shoe\n2,"cut ""off""'),
        make_upload(5, "\r\n"),
        make_upload(6, None),
    )
    parsed_df = archives.parse_files(warehouse, "csv", folder.read("export_files"))
    assert values(
        parsed_df, "file_id", "row_no", "activity_id", "name", "distance", "source"
    ) == [
        (1, 1, 1, long_name, None, "bulk_export"),
        (1, 2, None, ' 5" C:\\ ', 8.5, "bulk_export"),
        (1, 3, None, None, None, "bulk_export"),
        (1, 4, 3, None, None, "bulk_export"),
        (2, 1, None, None, None, None),
    ]
    report_df = warehouse.read(archives.get_unreadable_files_table("csv"))
    assert values(report_df, "file_id", "problem") == [
        (4, "ends_inside_quotes"),
        (5, "empty"),
        (6, "empty"),
    ]


def test_random_fields_round_trip_through_csv(folder):
    rng = random.Random(7)
    files, expected = [], []
    for file_id in range(200):
        rows = [
            [
                "".join(rng.choices('ab ,"\r\n\\$é😀', k=rng.randrange(6)))
                for _ in range(3)
            ]
            for _ in range(10)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
        writer.writerows([["Gear", "Activity Name", "Filename"], *rows])
        files.append(make_upload(file_id, buffer.getvalue()))
        expected += [
            (file_id, row_no, *(field or None for field in row))
            for row_no, row in enumerate(rows, start=1)
        ]
    parsed_df = folder.add("export_files", *files).query("export_csv_parse")
    assert (
        values(parsed_df, "file_id", "row_no", "gear_name", "name", "file_name")
        == expected
    )


def test_gpx_sensor_parsing_stops_at_first_invalid_reading(folder, warehouse):
    readings = [
        "<x:deep><x:er><x:hr> 120 </x:hr></x:er></x:deep><cad>80</cad><maxhr>130</maxhr>",
        "<cad>81</cad><hr>141.5</hr><cad>82</cad>",
        "<hr/><cad>83</cad>",
        "<HR>140</HR>",
    ]
    points = [
        point(f"<ele>high</ele><hr>1</hr><extensions>{inner_xml}</extensions>")
        for inner_xml in readings
    ]
    route_only = '<gpx><wpt lat="1" lon="1"/><rte><rtept lat="1" lon="1"/></rte></gpx>'
    folder.add(
        "gpx_files",
        make_upload(1, gpx(*points)),
        make_upload(2, gpx(*points)[:-3]),
        make_upload(3, route_only),
        make_upload(4, ""),
    )
    parsed_df = archives.parse_files(warehouse, "gpx", folder.read("gpx_files"))
    assert values(parsed_df, "point_no", "heartrate", "cadence", "altitude") == [
        (1, 130, 80, None),
        (2, None, 81, None),
        (3, None, None, None),
        (4, None, None, None),
    ]
    report_df = warehouse.read(archives.get_unreadable_files_table("gpx"))
    assert values(report_df, "file_id", "problem") == [
        (2, "malformed_xml"),
        (4, "empty"),
    ]


def test_checksum_matches_published_check_value():
    assert has_valid_checksum(b"123456789" + struct.pack("<H", 0xBB3D))


def test_only_correct_checksum_is_accepted():
    rng = random.Random(5)
    for length in (*range(70), 1000, 7777):
        data = rng.randbytes(length)
        checksums = (
            range(2**16)
            if length == 3
            else {bitwise_crc(data), *rng.sample(range(2**16), 20)}
        )
        accepted = [
            checksum
            for checksum in checksums
            if has_valid_checksum(data + struct.pack("<H", checksum))
        ]
        assert accepted == [bitwise_crc(data)]


def test_fit_parser_handles_redefinitions_and_reports_malformed_files(
    folder, warehouse
):
    valid = make_fit_file(
        make_fit_definition(0, 20, [(253, 4), (99, 3), (0, 4), (1, 4), (3, 1)]),
        struct.pack("<BI3xiiB", 0, 60, 2**30, -(2**30), 255),
        struct.pack("<BI3xiiB", 0, 2**32 - 1, -(2**29), 2**31 - 1, 0),
        make_fit_definition(1, 21, [(3, 1)]),
        bytes([1, 7]),
        make_fit_definition(0, 20, [(2, 2)], order=">"),
        struct.pack(">BH", 0, 3000),
        header_size=12,
    )
    malformed = [
        valid[:-1],
        valid[:20] + b"\xff" + valid[21:],
        b"no device wrote this",
        make_fit_file(bytes([5, 1])),
        None,
    ]
    folder.add(
        "fit_files",
        make_upload(0, valid),
        *(
            make_upload(file_id, content)
            for file_id, content in enumerate(malformed, 1)
        ),
    )
    parsed_df = archives.parse_files(warehouse, "fit", folder.read("fit_files"))
    assert values(
        parsed_df,
        "record_no",
        "recorded_at",
        "latitude",
        "longitude",
        "heartrate",
        "altitude",
    ) == [
        (1, FIT_EPOCH_DATETIME + timedelta(minutes=1), 90.0, -(2.0**30), None, None),
        (2, None, -45.0, None, 0, None),
        (3, None, None, None, None, 100.0),
    ]
    problems = values(
        warehouse.read(archives.get_unreadable_files_table("fit")), "file_id", "problem"
    )
    assert problems == list(
        enumerate(
            ["cut_off", "bad_checksum", "not_fit", "malformed_messages", "empty"], 1
        )
    )


def test_fit_parser_handles_compressed_timestamps_and_developer_fields(folder):
    with_developer_field = make_fit_definition(0x20 | 1, 20, [(3, 1)]) + bytes(
        [1, 0, 2, 0]
    )
    content = make_fit_file(
        make_fit_definition(0, 21, [(253, 4)]),
        struct.pack("<BI", 0, 62),
        with_developer_field,
        bytes([0x80 | 1 << 5 | 31, 101, 9, 9]),
        bytes([0x80 | 1 << 5 | 2, 102, 9, 9]),
    )
    rows = values(
        folder.add("fit_files", make_upload(1, content)).query("fit_file_parse"),
        "recorded_at",
        "heartrate",
    )
    assert rows == [
        (FIT_EPOCH_DATETIME + timedelta(seconds=63), 101),
        (FIT_EPOCH_DATETIME + timedelta(seconds=66), 102),
    ]


def test_import_converts_units_and_skips_duplicates(folder, warehouse):
    folder.add("raw_activities", run(1)).add(
        "raw_gear",
        make_gear("g9", "Racer"),
        make_gear("g10", "Racer"),
        make_gear("g0", "racer"),
    )
    lines = [
        "Activity ID,Activity Date,Distance,Moving Time,Gear",
        "1,,1,1,",
        "2,,1,1,",
        '2,"May 3, 2027, 12:10:00 AM",7.25,59.9,Racer',
        '3,"Feb 30, 2027, 6:10:00 PM",,,Racer ',
        "0,,1,1,",
        ",,1,1,",
    ]
    files_df = folder.add("export_files", make_upload(1, "\n".join(lines))).read(
        "export_files"
    )
    bronze.adopt_tables(warehouse, folder)
    inserted_df = archives.import_activity_lists(warehouse, files_df)
    assert values(
        inserted_df, "activity_id", "start_date", "distance", "moving_time", "gear_id"
    ) == [
        (2, at("2027-05-03 00:10"), 7250.0, 59, "g10"),
        (3, None, None, None, None),
    ]
    assert values(warehouse.read(archives.ROWS_WITHOUT_ID_TABLE), "row_no") == [5, 6]
    assert archives.import_activity_lists(warehouse.reopen(), files_df).isEmpty()


def test_track_load_reports_status_of_every_file(folder, warehouse):
    folder.add("export_files", make_upload(1, "Activity ID,Filename\n8,track\n7,track"))
    folder.add(
        "gpx_files",
        make_upload(1, gpx(make_timed_point("00", 90))),
        make_upload(
            2,
            gpx(
                make_timed_point("01.7", 101),
                make_timed_point("00.8", 102),
                make_timed_point("02", 103),
                point(),
            ),
        ),
        make_upload(3, gpx(point())),
        make_upload(4, gpx(make_timed_point("00", 90)), athlete_id=2),
        make_upload(5, "<gpx"),
    )
    for _ in range(2):
        archives.load_track_files(
            warehouse, *map(folder.read, ("export_files", "gpx_files", "fit_files"))
        )
    samples_df = bronze.read_table(warehouse, "raw_streams")
    assert values(samples_df, "activity_id", "time_offset", "heartrate") == [
        (7, 0, 102.0),
        (7, 1, 103.0),
    ]
    assert values(
        warehouse.read(archives.TRACK_FILES_TABLE), "file_id", *REPORT_COLUMNS
    ) == [
        (1, 7, "superseded", None, 1, 0, 0),
        (2, 7, "loaded", None, 4, 2, 0),
        (3, 7, "no_points", None, 1, 0, 0),
        (4, None, "unlinked", None, 1, 0, 0),
        (5, 7, "unreadable", "bad_xml", 0, 0, 0),
    ]


def test_track_report_flags_clock_errors_and_each_parse_failure(folder):
    folder.add("export_files", make_upload(1, "Activity ID,Filename\n7,track"))
    early_points = [
        point(f"<time>{time}Z</time>")
        for time in ("1900-01-01T00:00:00", "1968-01-20T03:14:07")
    ]
    folder.add(
        "gpx_files",
        make_upload(
            0,
            gpx(
                *early_points,
                *(make_timed_point(f"0{second}", 90) for second in range(5)),
            ),
        ),
    )
    valid = make_fit_file(make_fit_definition(0, 20, [(253, 4)]))
    malformed = [
        b"",
        b"no device wrote this",
        valid[:-1],
        valid[:-1] + b"?",
        b"\x05" + valid[1:],
    ]
    folder.add(
        "fit_files",
        *(
            make_upload(file_id, content, "other")
            for file_id, content in enumerate(malformed, 1)
        ),
    )
    reasons = ["empty", "not_fit", "cut_off", "corrupt", "corrupt"]
    assert values(folder.query("track_file_report"), "file_id", *REPORT_COLUMNS) == [
        (0, 7, "loaded", "wild_clock", 7, 2, 5),
        *(
            (file_id, None, "unreadable", reason, 0, 0, 0)
            for file_id, reason in enumerate(reasons, 1)
        ),
    ]


def test_track_report_counts_match_parsed_and_loaded_rows(spark, data_dir):
    report_df = queries.track_file_report(spark, data_dir)
    parsed_counts = [
        (source, file["file_id"], len(list(read(file))))
        for source, read in (("fit", read_fit), ("gpx", read_gpx))
        for file in read_table_rows(data_dir, f"{source}_files")
    ]
    assert values(report_df, "source", "file_id", "point_count") == sorted(
        parsed_counts
    )
    loaded_counts_df = (
        queries.track_files_load(spark, data_dir)
        .groupBy("activity_id", "source")
        .count()
    )
    reported_counts = values(
        report_df.filter("status = 'loaded'"), "activity_id", "source", "sample_count"
    )
    assert reported_counts == values(loaded_counts_df, "activity_id", "source", "count")


def test_import_workflow_matches_reference_merge_of_activities_and_tracks(
    spark, data_dir, folder
):
    new_activities, track_samples = (
        records(load(spark, data_dir))
        for load in (queries.bulk_export_import, queries.track_files_load)
    )
    populated_columns = {
        (row["activity_id"], name)
        for row in track_samples
        for name in row
        if row[name] is not None
    }
    samples = {
        (row["activity_id"], row["time_offset"]): row
        for row in read_table_rows(data_dir, "raw_streams")
    }
    for row in track_samples:
        merged = samples.setdefault((row["activity_id"], row["time_offset"]), {})
        merged.update(
            (name, row[name])
            for name in row
            if (row["activity_id"], name) in populated_columns
        )
    folder.add(
        "raw_activities", *read_table_rows(data_dir, "raw_activities"), *new_activities
    ).add("raw_streams", *samples.values())
    folder.add("hr_zones", *read_table_rows(data_dir, "hr_zones"))
    summary_sql = f"""
        SELECT athlete_id, count(*) AS total_runs, count(*) - count(ingested_at) AS imported_runs,
               sum(distance_km) AS total_distance_km, coalesce(sum(points), 0)::BIGINT AS gps_points,
               coalesce(sum(seconds), 0)::BIGINT AS zone_seconds, peak_ctl,
               (SELECT bool_and(success) FROM ({statement("quality_gate")})) AS gate_passed
        FROM ({statement("run_facts")})
        JOIN (SELECT athlete_id, max(ctl) AS peak_ctl FROM ({statement("training_load")}) GROUP BY 1) USING (athlete_id)
        LEFT JOIN (
            SELECT activity_id, count(*) AS points FROM ({statement("stg_gps_points")}) GROUP BY 1
        ) USING (activity_id)
        LEFT JOIN (
            SELECT activity_id, sum(seconds_in_zone) AS seconds FROM ({statement("stg_heartrate_zones")}) GROUP BY 1
        ) USING (activity_id)
        GROUP BY athlete_id, peak_ctl
    """
    assert_same_rows(
        queries.archive_import_workflow(spark, data_dir),
        run_sql(folder.path, summary_sql),
    )


def test_import_workflow_merges_tracks_by_measure_and_recovers_from_interruption(
    folder, warehouse, stop_at_commit
):
    header = (
        "Activity ID,Filename,Activity Date,Activity Type,Distance,Moving Time,Gear"
    )
    header += ",Average Heart Rate,Average Cadence"
    export_csv = (
        f'{header}\n1,track\n2,,"Apr 1, 2026, 6:10:00 AM",Run,5,1500,Racer,150,85'
    )
    folder.add("export_files", make_upload(1, export_csv)).add(
        "raw_gear", make_gear("g1", "Racer")
    ).add_zones()
    folder.add(
        "gpx_files",
        make_upload(
            1,
            gpx(make_timed_point("00", 90), point("<time>2027-05-01T00:00:05Z</time>")),
        ),
    )
    folder.add("raw_activities", run(1))
    folder.add(
        "raw_streams",
        *(
            sample(1, second, heartrate=120.0, velocity=3.0, source="api")
            for second in (5, 9)
        ),
    )
    bronze.adopt_tables(warehouse, folder)
    warehouse.commit()
    file_dfs = [
        folder.read(table) for table in ("export_files", "gpx_files", "fit_files")
    ]
    with stop_at_commit(1):
        workflows.run_archive_import(warehouse.reopen(), *file_dfs, SYNCED_AS_OF)
    models, validation_result = workflows.run_archive_import(
        warehouse.reopen(), *file_dfs, SYNCED_AS_OF
    )
    assert values(
        models["raw_streams"],
        "time_offset",
        "heartrate",
        "velocity",
        "latitude",
        "source",
    ) == [
        (0, 90, None, 1, "gpx"),
        (5, None, 3, 1, "gpx"),
        (9, 120, 3, None, "api"),
    ]
    summary_df = workflows.summarize_import(models, folder.read("raw_activities"))
    assert values(summary_df, *summary_df.columns) == [(1, 2, 1, 15, 2, 9, 5)]
    assert validation_result.passed


@pytest.mark.parametrize(
    ("gpx_upload", "source"), [("2027-05-01", "fit"), ("2027-05-02", "gpx")]
)
def test_fit_track_takes_precedence_unless_gpx_is_uploaded_later(
    folder, gpx_upload, source
):
    folder.add("export_files", make_upload(1, "Activity ID,Filename\n7,track"))
    folder.add(
        "gpx_files",
        make_upload(2, gpx(make_timed_point("00", 90)), uploaded_at=at(gpx_upload)),
    )
    folder.add(
        "fit_files",
        make_upload(
            1,
            make_fit_file(
                make_fit_definition(0, 20, [(253, 4)]), struct.pack("<BI", 0, 60)
            ),
        ),
    )
    assert values(folder.query("track_files_load"), "source") == [source]


def test_device_records_overwrite_entire_samples_and_update_ingested_at(
    folder, warehouse
):
    def make_record(file_id, record_no, second, heart_rate):
        recorded_at = (
            None if second is None else at("2027-05-01") + timedelta(seconds=second)
        )
        key_fields = {"file_id": file_id, "record_no": record_no, "activity_id": 1}
        return {
            **key_fields,
            "recorded_at": recorded_at,
            "heart_rate": heart_rate,
            "position_lat": -(2**30),
        }

    folder.add("raw_streams", sample(1, 0, cadence=80.0), sample(1, 9, cadence=81.0))
    folder.add(
        "fit_records",
        make_record(1, 1, 0, 90),
        make_record(2, 1, 5, 91),
        make_record(2, 2, 5.5, None),
        make_record(3, 1, None, 93),
    )
    folder.add("fit_records", *[make_record(2, 3, 5 + 2**31, 94)] * 2)
    bronze.adopt_tables(warehouse, folder)
    archives.load_device_records(
        warehouse, folder.read("fit_records"), now=at("2027-06-01")
    )
    samples_df = bronze.read_table(warehouse, "raw_streams")
    assert values(
        samples_df, "time_offset", "heartrate", "cadence", "latitude", "ingested_at"
    ) == [
        (0, None, None, -90.0, at("2027-06-01")),
        (9, None, 81.0, None, at("2027-05-19 02:00")),
    ]
    assert values(
        warehouse.read(archives.CLOCK_ERRORS_TABLE), "file_id", "lost_points"
    ) == [(2, 1)]


def test_all_negative_latitudes_are_converted_only_with_always_degrees(folder):
    record = {
        "file_id": 1,
        "record_no": 1,
        "position_lat": -(2**29),
        "position_long": 2**29,
    }
    records_df = folder.add("fit_records", record, record).read("fit_records")
    assert values(normalize_records(records_df), "latitude", "longitude") == [
        (-(2.0**29), 45.0)
    ]
    assert values(
        normalize_records(records_df, always_degrees=True), "latitude", "longitude"
    ) == [(-45.0, 45.0)]
