"""Tests for dashboard page requests and their datasets, using hand-calculated expected results."""

from datetime import date

import pytest

from pacelake.dashboard import pages
from pacelake.dashboard.selection import Selection
from pacelake.models.catalog import Models, StaleBuildError
from pacelake.periods import (
    CALENDAR,
    STORED_AS_OF,
    SYNCED_AS_OF,
    Period,
    get_date_presets,
)
from pacelake.plans import bronze, build
from pacelake.plans.load_refresh import refresh_training_load
from pacelake.sources.tables import InputFolder
from tests.builders import run, sample, make_gear
from tests.comparing import assert_same_rows, run_reference_sql, records, values


def make_lap(activity_id, lap_index, moving_time):
    return {
        "activity_id": activity_id,
        "lap_index": lap_index,
        "distance": 1000.0,
        "moving_time": moving_time,
    }


def test_single_athlete_page_matches_reference_sql(spark, data_dir, warehouse):
    inputs = InputFolder(spark, data_dir)
    reference_rows = run_reference_sql(data_dir, "dashboard_page_read")
    bronze.adopt_tables(warehouse, inputs)
    build.build_models(warehouse, STORED_AS_OF, inputs.read("hr_zones"))
    request = next(
        (row["athlete_id"], "YTD")
        for row in reference_rows
        if (row["panel"], row["preset"]) == ("zones", "YTD")
    )
    page = pages.read_page(
        Selection(
            Models.stored_in(warehouse.reopen()), get_date_presets(STORED_AS_OF)["YTD"]
        ),
        request[0],
    )
    assert_same_rows(
        pages.summarize_panels(page),
        [
            row
            for row in reference_rows
            if (row["athlete_id"], row["preset"]) == request
        ],
    )
    positions = [row["position"] for row in records(page["activities"])]
    assert positions == sorted(positions)
    assert {"label", "gear_name"} < set(page["activities"].columns)


@pytest.mark.parametrize(
    ("days", "shapes"),
    [
        (8, ["daily", "strip", "daily"]),
        (9, ["daily", "calendar", "weekly"]),
        (32, ["daily", "calendar", "weekly"]),
        (33, ["weekly", "calendar", "weekly"]),
    ],
)
def test_date_range_length_determines_panel_shapes(folder, days, shapes):
    folder.add(
        "raw_activities",
        run(1, "2027-05-08"),
        run(2),
        run(3, "2027-05-13"),
        run(4, athlete_id=2),
    )
    folder.add(
        "raw_laps",
        make_lap(1, 10, 240),
        make_lap(1, 9, 300),
        make_lap(2, 1, 360),
        make_lap(3, 1, 420),
    )
    selection = Selection(folder.models(), Period.ending(date(2027, 5, 12), days))
    page = pages.read_page(
        selection, athlete_id=1, activity_id=1 if days == 8 else None
    )
    assert [
        page[name].first()["shape"] for name in ("distance", "heatmap", "pace")
    ] == shapes
    assert [row["pace_min_per_km"] for row in records(page["splits"])] == (
        [5.0, 4.0] if days == 8 else [6.0]
    )


def test_mismatched_as_of_dates_raise_stale_build_error(folder, warehouse):
    bronze.adopt_tables(warehouse, folder.add("raw_activities", run(1)))
    build.build_models(warehouse, STORED_AS_OF)
    models = Models.stored_in(warehouse.reopen())
    assert models.as_of == STORED_AS_OF
    with pytest.raises(StaleBuildError, match="Rebuild"):
        Models.stored_in(warehouse, SYNCED_AS_OF)
    with pytest.raises(StaleBuildError, match="ends after"):
        Selection(models, get_date_presets(SYNCED_AS_OF)["7 days"])
    refresh_training_load(
        warehouse, folder.read("raw_activities"), CALENDAR.until(SYNCED_AS_OF)
    )
    with pytest.raises(StaleBuildError, match="Rebuild"):
        Models.stored_in(warehouse)


def test_latest_run_sorts_null_dates_first_and_breaks_ties_by_highest_id(folder):
    folder.add(
        "raw_activities",
        *(run(1, None), run(2, None, moving_time=3600), run(3, "2027-05-19")),
        *(run(activity_id, athlete_id=2) for activity_id in (5, 6)),
        run(7, "2027-05-11", athlete_id=2, sport_type="TrailRun"),
    )
    latest = values(folder.query("latest_run"), "activity_id", "date_day", "avg_pace")
    assert latest == [(2, None, 6.0), (6, date(2027, 5, 10), 5.0)]


def test_latest_form_uses_six_week_lookback(folder):
    start_dates = ["2027-04-07", "2027-04-08", "2027-05-12", "2027-05-13"]
    folder.add(
        "raw_activities",
        *(
            run(n, start, athlete_id=n, distance=168_000.0)
            for n, start in enumerate(start_dates)
        ),
    )
    assert values(folder.query("latest_form"), "athlete_id", "tsb", "tsb_status") == [
        (0, 0.0, "Optimal"),
        (1, 4.0, "Fresh"),
        (2, 4.0, "Fresh"),
        (3, -20.0, "Overreaching"),
    ]


def test_daily_rolling_average_includes_days_before_range(folder):
    folder.add(
        "raw_activities", run(1, "2027-04-13"), run(2, "2027-04-14", distance=7000.0)
    )
    folder.add(
        "raw_activities", run(3, "2027-04-22", distance=14_000.0, sport_type="TrailRun")
    )
    trend = values(
        folder.query("distance_trend_daily"), "date_day", "distance_km", "rolling_7d"
    )
    assert len(trend) == 30
    assert trend[:3] == [
        (date(2027, 4, 20), 0, 1),
        (date(2027, 4, 21), 0, 0),
        (date(2027, 4, 22), 14, 2),
    ]


def test_weekly_rolling_average_includes_weeks_before_range(folder):
    folder.add(
        "raw_activities",
        run(1, "2026-05-03"),
        run(2, "2026-05-04"),
        run(3, "2026-05-21", distance=20_000.0),
    )
    trend = values(
        folder.query("distance_trend_weekly"),
        "week_start_date",
        "distance_km",
        "rolling_4w",
    )
    assert trend[:2] == [(date(2026, 5, 25), 0, 7.5), (date(2026, 6, 1), 0, 5)]


def test_week_strip_labels_seven_days(folder):
    folder.add(
        "raw_activities",
        run(1, "2027-05-12"),
        run(2, "2027-05-13", name="Easy", moving_time=3060),
    )
    cells = values(
        folder.query("activity_week_strip"),
        "date_day",
        "day_label",
        "workout_types",
        "pace_text",
    )
    assert [cell[1:] for cell in cells[::6]] == [
        ("Thu, May 13", "Easy", "5:06 /km"),
        ("Wed, May 19", "None", "N/A"),
    ]


def test_workout_type_counts_average_cadence_and_options(folder):
    folder.add(
        "raw_activities",
        run(1, "2027-05-13", name="Tempo", average_cadence=90.0, distance=1000.0),
        run(2, "2027-05-12", name="Tempo", average_cadence=80.0),
        run(3, "2027-05-13", name="Easy", sport_type="TrailRun"),
        run(4, None, name="Race"),
    )
    preset_filter = "preset LIKE '% days'"
    counts = values(
        folder.query("workout_distribution").filter(preset_filter),
        "preset",
        "workout_type",
        "run_count",
    )
    assert counts == [("30 days", "Tempo", 2), ("7 days", "Tempo", 1)]
    cadences = values(
        folder.query("cadence_by_workout").filter(preset_filter),
        "preset",
        "avg_cadence",
    )
    assert cadences == [("30 days", 170.0), ("7 days", 180.0)]
    options = values(folder.query("workout_type_options"), "option_no", "workout_type")
    assert options == [(1, "Easy"), (2, "Race"), (3, "Tempo")]


def test_zone_minutes_include_all_valid_runs_in_range(folder):
    runs = (
        run(1, "2027-05-13", sport_type="TrailRun"),
        run(2, "2026-05-20"),
        run(3, "2026-05-19"),
        run(4, gear_id=None),
    )
    folder.add("raw_activities", *runs).add_zones()
    folder.add(
        "raw_streams",
        *(
            sample(n, time_offset, heartrate=150.0)
            for n in range(1, 6)
            for time_offset in (0, 90)
        ),
    )
    minutes = values(folder.query("zone_minutes"), "total_minutes", "zone")
    assert minutes == [(1.5, "Z2")] * 5 + [(3.0, "Z2")]


def test_weekly_ramp_samples_align_to_end_date(folder):
    folder.add(
        "raw_activities",
        run(1, "2027-05-12", distance=42_000.0),
        run(2, "2027-05-13", distance=84_000.0),
    )
    points = values(
        folder.query("ramp_weekly_samples"), "point_no", "date_day", "ramp_rate"
    )
    assert points[0] == (1, date(2026, 5, 27), 0)
    assert points[-2:] == [(51, date(2027, 5, 12), 1), (52, date(2027, 5, 19), 2)]


def test_gear_chart_range_leaves_room_for_longest_label(folder):
    folder.add(
        "raw_gear",
        make_gear("g1", "New"),
        make_gear("g2", "Worn", athlete_id=2),
        make_gear("g3", "Unused", athlete_id=3),
    )
    folder.add(
        "raw_activities",
        run(1, distance=70_000.0),
        run(2, distance=560_000.0, gear_id="g2"),
    )
    assert values(folder.query("gear_chart_range"), "athlete_id", "percent_max") == [
        (1, 105),
        (2, 120),
    ]
