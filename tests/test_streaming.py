"""Streaming queries must produce the same tables regardless of batching, input order, duplicates and restarts."""

import random
from datetime import date

import pytest

from pacelake.models.zones import collect_zones
from pacelake.plans import bronze, ingest
from pacelake.streaming import (
    bronze_sync,
    daily_totals,
    delivery_match,
    gear_alerts,
    quality_monitor,
    zone_seconds,
)
from tests.builders import (
    at,
    make_delivery,
    make_recording,
    run,
    make_run_body,
    sample,
    make_gear,
)
from tests.comparing import values

# Query name -> (source tables, sink table, start function).
STREAMS = {
    "stream_activity_sync": (
        ["activity_payloads"],
        "bronze.raw_activities",
        bronze_sync.sync_activities,
    ),
    "stream_sample_sync": (
        ["stream_payloads"],
        "bronze.raw_streams",
        bronze_sync.sync_samples,
    ),
    "stream_daily_totals": (
        ["activity_payloads"],
        daily_totals.DAILY_TOTALS_TABLE,
        daily_totals.keep_daily_totals,
    ),
    "stream_zone_seconds": (
        ["raw_streams"],
        zone_seconds.ZONE_SECONDS_TABLE,
        zone_seconds.keep_zone_seconds,
    ),
    "stream_gear_alerts": (
        ["raw_activities"],
        gear_alerts.GEAR_ALERTS_TABLE,
        gear_alerts.keep_gear_alerts,
    ),
    "stream_delivery_match": (
        ["activity_payloads", "stream_payloads"],
        delivery_match.DELIVERY_PAIRS_TABLE,
        delivery_match.keep_delivery_pairs,
    ),
    "stream_quality_monitor": (
        ["activity_payloads"],
        quality_monitor.DELIVERY_QUALITY_TABLE,
        quality_monitor.monitor_deliveries,
    ),
}


def run_stream_from_checkpoint(name, warehouse, folder):
    """Start a stream from its checkpoint, process all available input, and return its sink table."""
    source_tables, sink_table, start_query = STREAMS[name]
    arguments = [folder.stream(table) for table in source_tables]
    if name == "stream_zone_seconds":
        arguments.append(collect_zones(folder.read("hr_zones")))
    if name == "stream_gear_alerts":
        arguments.append(lambda: folder.read("raw_gear"))
    start_query(warehouse.reopen(), *arguments).awaitTermination()
    return warehouse.reopen().read(sink_table)


def test_two_streams_can_share_a_warehouse(folder, warehouse):
    for key in range(1, 4):
        folder.add(
            "activity_payloads",
            make_delivery(key, make_run_body(key)),
            make_delivery(-key, None),
        )
        folder.add(
            "stream_payloads",
            make_recording(key, key, time=[0]),
            make_recording(-key, key, heartrate=[1]),
        )
    active_queries = [
        bronze_sync.sync_activities(
            warehouse.reopen(), folder.stream("activity_payloads", files_per_batch=1)
        ),
        bronze_sync.sync_samples(
            warehouse.reopen(), folder.stream("stream_payloads", files_per_batch=1)
        ),
    ]
    for query in active_queries:
        query.awaitTermination()
    snapshot = warehouse.reopen()
    assert [snapshot.read(table).count() for table in snapshot.tables()] == [3, 3, 3, 3]


def test_daily_totals_apply_updates_and_ignore_stale_deliveries(folder, warehouse):
    def ingest_and_get_daily_counts(*deliveries):
        totals_df = run_stream_from_checkpoint(
            "stream_daily_totals",
            warehouse,
            folder.add("activity_payloads", *deliveries),
        )
        return [
            (day.day, run_count)
            for day, run_count in values(totals_df, "date_day", "total_runs")
        ]

    assert ingest_and_get_daily_counts(
        make_delivery(1, make_run_body(1)), make_delivery(2, make_run_body(2))
    ) == [(10, 2)]
    assert ingest_and_get_daily_counts(
        make_delivery(3, make_run_body(1, "2027-05-11T08:00:00Z"), minute=9)
    ) == [(10, 1), (11, 1)]
    assert ingest_and_get_daily_counts(
        make_delivery(4, make_run_body(2, gear_id=None), minute=9),
        make_delivery(5, make_run_body(1), minute=5),
    ) == [(11, 1)]


def test_late_arriving_run_moves_gear_alert_earlier(folder, warehouse):
    def ingest_and_get_alerts(*runs):
        rows = [
            run(day, distance=km * 1000.0, ingested_at=at(f"2027-05-0{day}"))
            for day, km in runs
        ]
        alerts_df = run_stream_from_checkpoint(
            "stream_gear_alerts", warehouse, folder.add("raw_activities", *rows)
        )
        return values(alerts_df, "mark_percent", "activity_id", "total_km")

    folder.add("raw_gear", make_gear("g1", "Trainer"))
    assert ingest_and_get_alerts((2, 400), (3, 400), (4, 400)) == [
        (70, 3, 800.0),
        (100, 3, 800.0),
    ]
    assert ingest_and_get_alerts((1, 90)) == [(70, 2, 490.0), (100, 3, 890.0)]
    assert values(
        warehouse.reopen().read(gear_alerts.EARLY_RUNS_TABLE), "activity_id"
    ) == [1, 2, 3]


def test_delivery_match_window_is_thirty_minutes_inclusive(folder, warehouse):
    folder.add(
        "activity_payloads",
        *(make_delivery(minute, {"id": 1}, minute) for minute in (19, 20, 50, 51)),
    )
    assert (
        values(
            run_stream_from_checkpoint("stream_delivery_match", warehouse, folder),
            "wait_seconds",
        )
        == [None] * 4
    )
    folder.add(
        "stream_payloads",
        *(
            make_delivery(delivery_id, None, minute=50, activity_id=1)
            for delivery_id in (8, 7)
        ),
    )
    pairs_df = run_stream_from_checkpoint("stream_delivery_match", warehouse, folder)
    assert values(pairs_df, "delivery_id", "stream_delivery_id", "wait_seconds") == [
        (19, None, None),
        (20, 7, 1800),
        (50, 7, 0),
        (51, None, None),
    ]


def test_quality_monitor_counts_distinct_delivery_ids(folder, warehouse):
    delivery_ids = [*range(-130, 130), -(2**63), 2**63 - 1]
    folder.add(
        "activity_payloads",
        *(
            make_delivery(delivery_id, {"id": delivery_id % 2})
            for delivery_id in delivery_ids * 2
        ),
    )
    assert values(
        run_stream_from_checkpoint("stream_quality_monitor", warehouse, folder),
        "deliveries",
        "rejected",
    ) == [(262, 131)]


def test_quality_monitor_counts_delivery_arriving_one_year_late(folder, warehouse):
    for minutes in ([0], [600_000], [600_001], [1, 1]):
        folder.add(
            "activity_payloads",
            *(make_delivery(minute, None, minute) for minute in minutes),
        )
        counts_df = run_stream_from_checkpoint(
            "stream_quality_monitor", warehouse, folder
        )
    assert values(counts_df, "rejected") == [2, 2]


def test_late_delivery_does_not_overwrite_backfilled_values(folder, warehouse):
    folder.add(
        "activity_payloads", make_delivery(1, {"id": 1, "name": "Renamed"}, minute=30)
    )
    folder.add(
        "stream_payloads", make_recording(1, 1, minute=30, time=[0], heartrate=[150])
    )
    ingest.backfill(warehouse, folder)
    late_folder = folder.empty(folder.spark, f"{folder.path}-late")
    late_folder.add(
        "activity_payloads",
        make_delivery(2, {"id": 1, "name": "First name", "calories": 500}),
    )
    late_folder.add(
        "stream_payloads", make_recording(2, 1, time=[0], heartrate=[99], cadence=[80])
    )
    assert values(
        run_stream_from_checkpoint("stream_activity_sync", warehouse, late_folder),
        "name",
        "calories",
    ) == [("Renamed", 500)]
    assert values(
        run_stream_from_checkpoint("stream_sample_sync", warehouse, late_folder),
        "heartrate",
        "cadence",
    ) == [(150, 80)]


def test_late_arriving_gear_triggers_alerts_for_existing_runs(folder, warehouse):
    assert run_stream_from_checkpoint(
        "stream_gear_alerts",
        warehouse,
        folder.add("raw_activities", run(1, distance=7e5)),
    ).isEmpty()
    alerts_df = run_stream_from_checkpoint(
        "stream_gear_alerts",
        warehouse,
        folder.add("raw_gear", make_gear("g1", "Trainer")),
    )
    assert values(alerts_df, "mark_percent", "gear_name") == [
        (70, "Trainer"),
        (100, "Trainer"),
    ]


def test_micro_batch_reads_and_writes_only_affected_partitions(
    folder, warehouse, tmp_path
):
    old_id = 1 << 30
    new_id = 1 << 31
    large_time_offset = 30_000_000
    folder.add(
        "activity_payloads",
        make_delivery(1, make_run_body(old_id, "2026-05-10T08:00:00Z")),
    ).add_zones()
    folder.add(
        "raw_streams",
        *(sample(old_id, time_offset, heartrate=99.0) for time_offset in (0, 5)),
        sample(7, 0, heartrate=99.0),
    )
    for name in ("stream_daily_totals", "stream_zone_seconds"):
        run_stream_from_checkpoint(name, warehouse, folder)
    # Deliberately corrupt the existing files so that a micro-batch fails if it reads any of them.
    for table in (
        daily_totals.ACTIVITY_CONTRIBUTIONS_TABLE,
        daily_totals.DAY_CONTRIBUTIONS_TABLE,
        zone_seconds.SAMPLES_TABLE,
    ):
        for file in tmp_path.joinpath("warehouse", *table.split(".")).rglob(
            "*.parquet"
        ):
            file.write_bytes(b"unreadable")

    folder.add("activity_payloads", make_delivery(2, make_run_body(new_id)))
    folder.add("raw_streams", sample(old_id, large_time_offset, heartrate=99.0))
    totals_df = run_stream_from_checkpoint("stream_daily_totals", warehouse, folder)
    assert values(totals_df, "date_day", "total_runs") == [
        (date(2026, 5, 10), 1),
        (date(2027, 5, 10), 1),
    ]
    assert values(
        run_stream_from_checkpoint("stream_zone_seconds", warehouse, folder),
        "seconds_in_zone",
    ) == [large_time_offset]
