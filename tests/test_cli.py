from datetime import date

import pytest

from pacelake import cli
from pacelake.ready_made import QUERIES
from tests.builders import (
    make_delivery,
    make_recording,
    run,
    make_run_body,
    sample,
    make_gear,
)
from tests.comparing import values

AS_OF_ARGS = ("--as-of", "2027-05-19")


@pytest.fixture
def call(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.location])


def test_end_to_end_from_setup_to_dashboard(folder, warehouse, call, capsys):
    folder.add(
        "activity_payloads",
        make_delivery(1, make_run_body(1, name="Tempo")),
        make_delivery(2, make_run_body(2)),
    )
    assert (
        call(
            "setup",
            "--input",
            folder.path,
            *AS_OF_ARGS,
            "--calendar",
            "2027-05-01/2027-12-31",
        )
        == 0
    )
    assert warehouse.reopen().read("metrics.training_load").count() == 19
    assert (
        call(
            "publish",
            "--output",
            warehouse.location,
            *AS_OF_ARGS,
            "--workout-types",
            "Tempo",
        )
        == 0
    )
    assert values(warehouse.reopen().read("explorer.activity_list"), "activity_id") == [
        1
    ]
    assert call("show", "activity_list", 1) == 0
    assert "2027-05-10 - Tempo (10.0km)" in capsys.readouterr().out
    assert (
        call(
            "sql",
            "SELECT name FROM gold.fct_activities WHERE activity_id = :id",
            "--param",
            "id=2",
        )
        == 0
    )
    assert "Morning loop" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="PARSE_SYNTAX_ERROR"):
        call("sql", "SELECT FROM WHERE (")
    assert call("page", 1, "--days", "2027-05-09/2027-05-11") == 0
    assert "Mon, May 10" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="Rebuild"):
        call("publish", "--output", warehouse.location, "--as-of", "2027-05-26")

    folder.add("activity_payloads", make_delivery(3, make_run_body(3, moving_time=1)))
    assert call("nightly", "--input", folder.path, *AS_OF_ARGS) == 1
    assert call("validate", "--failed-rows") == 1
    assert values(warehouse.reopen().read("reports.failed_rows"), "rule") == [
        "pace_too_fast"
    ]


def test_individual_job_commands_succeed(folder, warehouse, call, tmp_path):
    folder.add("raw_activities", run(1, name="Easy")).add(
        "activity_edits", {"edit_id": 1, **run(5)}
    )
    folder.add(
        "activity_payloads",
        *(
            make_delivery(day, make_run_body(day, f"2027-05-0{day}T08:00:00Z"))
            for day in (2, 3, 4)
        ),
    )
    expected_ids_by_command = {
        ("adopt",): [1],
        ("sync", "--newest", 1): [1, 4],
        ("fill-range", "--before", "2027-05-03"): [1, 2, 4],
        ("backfill", "--strict"): [1, 2, 3, 4],
        ("load-records",): [1, 2, 3, 4],
        ("edit", *AS_OF_ARGS): [1, 2, 3, 4, 5],
    }
    for command, expected_ids in expected_ids_by_command.items():
        assert call(*command, "--input", folder.path) == 0
        assert (
            values(warehouse.reopen().read("bronze.raw_activities"), "activity_id")
            == expected_ids
        )
    (tmp_path / "zones.csv").write_text("zone,min_hr,max_hr\nAny,0,250\n")
    assert call("build", *AS_OF_ARGS, "--zones", tmp_path / "zones.csv") == 0
    for command in ("build", "refresh-load", "refresh-load", "validate"):
        assert call(command, *AS_OF_ARGS) == 0
    assert values(warehouse.reopen().read("lookups.hr_zones"), "zone") == ["Any"]
    assert warehouse.reopen().read("reports.last_load_refresh").isEmpty()
    for model_name in cli.ML_MODELS:
        assert call("train", model_name, *AS_OF_ARGS) == 0


def test_parameters_parse_as_dates_numbers_lists_or_strings():
    raw_params = ["a=2027-05-19", "b=20270519", 'c=["Run", "Race"]', "d=x=y", 'e="7"']
    parsed = [value for _, value in map(cli.parameter, raw_params)]
    assert parsed == [date(2027, 5, 19), 20270519, ["Run", "Race"], "x=y", "7"]


@pytest.mark.parametrize("stream", cli.STREAMS)
def test_streams_process_available_data_and_terminate(folder, warehouse, call, stream):
    folder.add("activity_payloads", make_delivery(1, make_run_body(1))).add(
        "stream_payloads", make_recording(1, 1, time=[0])
    )
    folder.add("raw_activities", run(1, distance=500_000.0)).add(
        "raw_gear", make_gear("g1", "Trainer")
    )
    folder.add(
        "raw_streams", sample(1, 0, heartrate=99.0), sample(1, 5, heartrate=99.0)
    ).add_zones()
    assert call("stream", stream, "--input", folder.path, "--files-per-batch", 1) == 0
    reopened = warehouse.reopen()
    assert [
        reopened.read(table).count()
        for table in reopened.tables()
        if table.startswith(("bronze", "live"))
    ] == [1]


def test_unpacked_archive_is_parsed_and_imported(warehouse, call, tmp_path):
    archive = tmp_path / "my archive"
    (archive / "tracks").mkdir(parents=True)
    (archive / "list.csv").write_text(
        "Activity ID,Filename\n7,tracks/é 1.GPX\n", encoding="utf-8-sig"
    )
    track = '<gpx><trk><trkseg><trkpt lat="1" lon="2"><time>2027-05-01T00:00:00Z</time></trkpt></trkseg></trk></gpx>'
    (archive / "tracks" / "é 1.GPX").write_text(track)
    (archive / "tracks" / "broken.fit").write_bytes(b"made up for this test")
    archive_args = "--input", archive, "--unpacked", "--athlete", 3

    assert call("parse", "fit", *archive_args) == 0
    report_df = warehouse.reopen().read("reports.unreadable_fit_files")
    assert values(report_df, "file_name", "problem") == [
        ("tracks/broken.fit", "not_fit")
    ]
    assert call("report-tracks", *archive_args) == 0
    assert values(warehouse.reopen().read("reports.track_files"), "status") == [
        "loaded",
        "unreadable",
    ]
    # The activity CSV has no date or sport type column, so validation fails.
    assert call("import-and-build", *archive_args, *AS_OF_ARGS) == 1
    assert values(
        warehouse.reopen().read("bronze.raw_activities"), "activity_id", "athlete_id"
    ) == [(7, 3)]
    assert values(
        warehouse.reopen().read("bronze.raw_streams"), "activity_id", "latitude"
    ) == [(7, 1.0)]


def test_archive_without_track_files_is_imported(warehouse, call, tmp_path):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "list.csv").write_text("Activity ID\n7\n")
    assert (
        call(
            "import-archives",
            "--input",
            f"{tmp_path}/archive/",
            "--unpacked",
            "--athlete",
            3,
        )
        == 0
    )
    assert values(warehouse.reopen().read("bronze.raw_activities"), "activity_id") == [
        7
    ]


def test_list_queries_prints_every_query_with_description(capsys):
    assert cli.main(["list-queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_result_is_written_as_parquet(spark, folder, tmp_path):
    output_path = str(tmp_path / "result")
    folder.add("raw_activities", run(1))
    assert (
        cli.main(
            ["query", "lifetime_stats", "--input", folder.path, "--output", output_path]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "total_runs") == [1]
