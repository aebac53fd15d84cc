"""Parsing and merging API payloads. The malformed bodies used here are synthetic."""

import pytest

from pacelake.plans import bronze, ingest
from pacelake.plans.ingest import DuplicateKeyError, LoadOptions
from pacelake.quality.quarantine import QUARANTINE_TABLE
from pacelake.schemas import BRONZE_KEYS
from tests.builders import (
    at,
    make_delivery,
    make_recording,
    run,
    make_run_body,
    sample,
    make_gear,
)
from tests.comparing import assert_same_rows, records, values

INVALID_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '""',
    "[]",
    '[{"id": 1}]',
    "<html></html>",
    '{"id": 1',
    "{'id': 1}",
]
INVALID_BODIES += [
    '{"id": 1} and more',
    '{"id": 1}{"id": 2}',
    '{"id": 1}}',
    '{"id": 1,}',
    '{"id": 1, "x": NaN}',
]
INVALID_BODIES += [
    '{"id": 1, "map": {"summary_polyline": "a"}',
    '{"time": {"data": [1]}',
]
INVALID_BODIES += [
    '{"id":1},"x":{"a":2}',
    '{"id":2},"_complete":true} <html>',
    'null,"fields":{"id":3}',
    '{"id":4}] x',
]


def test_invalid_json_objects_are_quarantined_in_every_feed(folder):
    invalid_deliveries = [
        make_delivery(i, body, activity_id=1) for i, body in enumerate(INVALID_BODIES)
    ]
    for table in ("activity_payloads", "stream_payloads", "gear_payloads"):
        folder.add(table, *invalid_deliveries, *invalid_deliveries)
    assert values(folder.query("payload_quarantine"), "reason") == [
        "not_object"
    ] * 3 * len(invalid_deliveries)
    assert folder.query("payload_field_coverage").isEmpty()


def test_quarantine_reason_matches_validation_failure(folder):
    bodies_without_id = [{}, {"id": 0}, {"id": None, "activity_id": 5}]
    folder.add(
        "activity_payloads",
        *(make_delivery(i, body) for i, body in enumerate(bodies_without_id)),
    )
    folder.add(
        "gear_payloads", make_delivery(1, {"id": ""}), make_delivery(2, {"id": " "})
    )
    folder.add(
        "stream_payloads",
        make_recording(1, 1, time=[0, 1], heartrate=[120]),
        make_recording(2, 1, time=[0, 1], unheard_of=[1, 2, 3]),
        make_recording(3, 1, heartrate=[120], cadence=[]),
        make_recording(4, 1, unheard_of=[1]),
        make_recording(5, 1),
        make_recording(6, 1, time=[], heartrate=[]),
        make_recording(7, 1, time=[0], unheard_of=[{"any": "thing"}]),
    )
    assert values(
        folder.checked("payload_quarantine"), "feed", "delivery_id", "reason"
    ) == [
        *(("activity", i, "no_id") for i in range(3)),
        ("gear", 1, "no_id"),
        *(("stream", i, "ragged") for i in (1, 2, 3)),
        ("stream", 4, "no_time"),
    ]
    assert values(folder.checked("land_streams"), "delivery_id") == [7]


def test_preferred_field_takes_precedence_even_when_null(folder):
    folder.add(
        "activity_payloads",
        make_delivery(
            1, {"activity_id": 1, "type": "Run", "map": {}, "map_polyline": "flat"}
        ),
        make_delivery(
            2,
            {
                "id": 2,
                "activity_id": 9,
                "type": "Run",
                "sport_type": None,
                "source": None,
            },
        ),
        make_delivery(
            3,
            {
                "id": 3,
                "map": {"summary_polyline": None},
                "map_polyline": "flat",
                "source": "watch",
            },
        ),
        make_delivery(
            4, {"id": 4, "map": {"summary_polyline": 'a\\"é\n'}, "Type": "Ride"}
        ),
    )
    assert values(
        folder.checked("land_activities"),
        "activity_id",
        "sport_type",
        "map_polyline",
        "source",
    ) == [
        (1, "Run", "flat", "api"),
        (2, None, None, None),
        (3, None, None, "watch"),
        (4, None, 'a\\"é\n', "api"),
    ]


def test_activity_upsert_overwrites_columns_present_in_any_delivery_of_the_sync(folder):
    folder.add("raw_activities", run(1), run(2), run(3))
    folder.add(
        "activity_payloads",
        make_delivery(1, {"id": 1, "name": "Renamed"}, sync_id=1),
        make_delivery(2, {"id": 2, "distance": 5.0}, sync_id=1),
        make_delivery(3, {"id": 3, "distance": 6.0}, sync_id=2),
        make_delivery(4, {"id": 0, "moving_time": 1}, sync_id=2),
    )
    assert values(
        folder.checked("upsert_activities"),
        "activity_id",
        "name",
        "distance",
        "moving_time",
    ) == [
        (1, "Renamed", None, 3000),
        (2, None, 5.0, 3000),
        (3, "Morning loop", 6.0, 3000),
    ]


def test_lap_upsert_requires_index_and_overwrites_only_delivered_columns(folder):
    stored_lap = {
        "activity_id": 1,
        "distance": 1000.0,
        "moving_time": 300,
        "elapsed_time": 310,
    }
    folder.add("raw_laps", *({**stored_lap, "lap_index": index} for index in (1, 2, 3)))
    splits = [
        {"split": 1, "distance": 1.0},
        {"split": None, "lap_index": 3, "elapsed_time": 1},
        None,
        {"lap_index": 2, "moving_time": 2},
        {"split": 1, "lap_index": 7, "distance": 3.0},
    ]
    folder.add(
        "activity_payloads", *[make_delivery(1, {"id": 1, "splits_metric": splits})] * 2
    )
    folder.add("activity_payloads", make_delivery(2, {"id": 1, "splits_metric": None}))
    assert values(folder.checked("land_laps"), "element_no", "lap_index") == [
        (1, 1),
        (4, 2),
        (5, 1),
    ]
    assert values(
        folder.checked("upsert_laps"),
        "lap_index",
        "distance",
        "moving_time",
        "elapsed_time",
    ) == [
        (1, 3.0, None, 310),
        (2, None, 2, 310),
        (3, 1000.0, 300, 310),
    ]
    assert values(
        folder.checked("batch_duplicate_keys"), "target", "sub_key", "copies"
    ) == [("laps", 1, 2)]


def test_stream_upsert_overwrites_only_delivered_series(folder):
    folder.add(
        "raw_streams",
        sample(1, 0, heartrate=100.0, cadence=80.0, latitude=5.0, source="fit"),
    )
    folder.add(
        "stream_payloads",
        make_recording(
            2, 1, minute=0, time=[0, 1], heartrate=[110, 111], altitude=[7, 8]
        ),
        make_recording(
            1,
            1,
            minute=5,
            time=[0, 1, 1],
            heartrate=[None, 121, 122],
            latlng=[[1, 2], None, [3, 4, 5]],
        ),
    )
    assert values(
        folder.checked("upsert_streams"),
        "time_offset",
        "heartrate",
        "cadence",
        "altitude",
        "latitude",
    ) == [
        (0, None, 80.0, 7.0, 5.0),
        (1, 122.0, None, 8.0, None),
    ]
    positions_df = folder.checked("land_stream_positions")
    assert values(positions_df, "time_offset", "latitude", "longitude") == [
        (0, 1.0, 2.0),
        (1, None, None),
    ]


def test_gear_upsert_uses_first_delivery_per_gear_and_sync(folder):
    folder.add(
        "raw_gear",
        make_gear("g1", "Old", retired=False),
        make_gear("g2", "Kept", retired=True),
    )
    folder.add(
        "gear_payloads",
        make_delivery(
            2, {"id": "g1", "name": "First", "retired": None}, minute=0, sync_id=1
        ),
        make_delivery(1, {"id": "g1", "name": "Second"}, minute=1, sync_id=1),
        make_delivery(3, {"id": "g2"}, sync_id=1),
        make_delivery(4, {"id": "G2"}, sync_id=1),
    )
    assert values(folder.checked("upsert_gear"), "gear_id", "name", "retired") == [
        ("G2", None, None),
        ("g1", "First", None),
        ("g2", "Kept", True),
    ]


def test_backfill_loads_positions_when_enabled(folder, warehouse):
    folder.add(
        "stream_payloads",
        make_recording(
            1, 1, time=[0], latlng=[[1.5, 2.5]], velocity_smooth=[3], heartrate=[99]
        ),
    )
    ingest.backfill(warehouse, folder, LoadOptions(positions=True))
    samples_df = bronze.read_table(warehouse, "raw_streams")
    assert values(samples_df, "latitude", "longitude", "velocity", "heartrate") == [
        (1.5, 2.5, 3.0, 99.0)
    ]


def test_strict_load_rejects_duplicate_keys(folder, warehouse):
    folder.add("stream_payloads", make_recording(1, 1, time=[4, 4]))
    with pytest.raises(DuplicateKeyError):
        ingest.backfill(warehouse, folder, LoadOptions(strict=True))
    assert warehouse.reopen().tables() == []


def test_backfill_is_idempotent(folder, warehouse):
    folder.add(
        "activity_payloads",
        make_delivery(1, make_run_body(1, splits_metric=[{"split": 1}])),
        make_delivery(2, "{oops"),
    )
    folder.add(
        "stream_payloads",
        make_recording(1, 1, time=[0, 1]),
        make_recording(2, 1, time=[0], heartrate=[]),
    )
    folder.add("gear_payloads", make_delivery(1, {"id": "g1"}))
    ingest.backfill(warehouse, folder)
    snapshot = {table: records(warehouse.read(table)) for table in warehouse.tables()}
    ingest.backfill(warehouse.reopen(), folder)
    for table, rows in snapshot.items():
        assert rows
        assert_same_rows(warehouse.reopen().read(table), rows)
    assert ("activity", "{oops") in values(snapshot[QUARANTINE_TABLE], "feed", "body")


def test_sync_loads_only_payloads_for_newest_activities(folder, warehouse):
    folder.add("raw_activities", run(1), run(3))
    folder.add(
        "activity_payloads",
        make_delivery(
            1,
            make_run_body(
                1, "2027-05-01T00:00:00Z", name="Too old", calories=1.0, gear_id="g0"
            ),
            sync_id=1,
        ),
        make_delivery(
            2, make_run_body(2, "2027-05-01T00:00:00Z", name="Tied"), sync_id=1
        ),
        make_delivery(
            3, make_run_body(3, "2027-05-02T00:00:00Z", name="Edited"), sync_id=1
        ),
        make_delivery(4, make_run_body(4, None), sync_id=1),
    )
    folder.add(
        "stream_payloads",
        make_recording(1, 1, time=[0]),
        make_recording(2, 2, time=[0]),
    )
    folder.add(
        "gear_payloads", make_delivery(1, {"id": "g0"}), make_delivery(2, {"id": "g1"})
    )
    bronze.adopt_tables(warehouse, folder)
    synced_df = ingest.sync_newest(warehouse, folder, count=2)
    assert values(synced_df, "activity_id", "action") == [(2, "insert"), (3, "update")]
    assert values(bronze.read_table(warehouse, "raw_activities"), "name") == [
        "Edited",
        "Morning loop",
        "Tied",
    ]
    assert values(bronze.read_table(warehouse, "raw_streams"), "activity_id") == [2]
    assert values(bronze.read_table(warehouse, "raw_gear"), "gear_id") == ["g1"]


def test_sync_without_deliveries_does_not_rewrite_tables(folder, warehouse):
    bronze.adopt_tables(warehouse, folder.add("raw_activities", run(1)))
    folders_before = [warehouse.folders(f"bronze.{name}") for name in BRONZE_KEYS]
    assert ingest.sync_newest(warehouse, folder).isEmpty()
    assert [
        warehouse.reopen().folders(f"bronze.{name}") for name in BRONZE_KEYS
    ] == folders_before


def test_fill_date_range_excludes_bounds_and_preserves_existing_rows(folder, warehouse):
    bronze.adopt_tables(warehouse, folder.add("raw_activities", run(2)))
    bodies = [
        make_run_body(day, f"2027-05-0{day}T00:00:00Z", name="New")
        for day in (1, 2, 3, 4)
    ] + [make_run_body(5, None)]
    folder.add(
        "activity_payloads", *(make_delivery(body["id"], body) for body in bodies)
    )
    bounds = at("2027-05-01"), at("2027-05-04")
    assert values(ingest.fill_date_range(warehouse, folder, *bounds), "inserted") == [
        False,
        True,
    ]
    assert values(ingest.fill_date_range(warehouse, folder, *bounds), "inserted") == [
        False,
        False,
    ]
    assert values(bronze.read_table(warehouse, "raw_activities"), "name") == [
        "Morning loop",
        "New",
    ]
    assert ingest.fill_date_range(warehouse, folder).filter("inserted").count() == 3


def test_merge_reads_and_rewrites_only_affected_partitions(folder, warehouse, tmp_path):
    old_id, *mid_ids, new_id = (30_000_000_000 + step * 10_000_000 for step in range(5))
    folder.add(
        "stream_payloads",
        *(
            make_recording(key, key, time=[0], heartrate=[100])
            for key in (old_id, *mid_ids)
        ),
    )
    ingest.merge_recordings(warehouse, folder)
    table_path = tmp_path / "warehouse" / "bronze" / "raw_streams"
    _, *unaffected_files = sorted(table_path.glob("*/range*/*.parquet"))
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    # Corrupt these files so the merge fails if it reads any of them.
    for file in unaffected_files:
        file.write_bytes(b"unreadable")

    batch = folder.empty(folder.spark, f"{folder.path}-night")
    batch.add(
        "stream_payloads",
        *(
            make_recording(-key, key, 1, time=[0], heartrate=[150])
            for key in (old_id, new_id)
        ),
    )
    ingest.merge_recordings(warehouse, batch)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(list(table_path.glob("*/range*"))) == 4 + 2
    merged_rows = values(
        bronze.read_table(warehouse, "raw_streams"), "activity_id", "heartrate"
    )
    assert merged_rows == [
        (old_id, 150),
        *((key, 100) for key in mid_ids),
        (new_id, 150),
    ]
