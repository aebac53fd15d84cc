import math
from datetime import date

import pytest

from pacelake.models import gold, zones
from pacelake.periods import CALENDAR
from tests.builders import run, sample
from tests.comparing import records, values


def test_staging_excludes_runs_failing_any_validity_rule(folder):
    invalid_overrides = [
        {"sport_type": "run"},
        {"sport_type": None},
        {"average_heartrate": None},
        {"gear_id": None},
        {"distance": 0.0},
        {"distance": None},
        {"moving_time": 0},
        {"average_cadence": None},
    ]
    folder.add(
        "raw_activities",
        *(run(i, **overrides) for i, overrides in enumerate(invalid_overrides)),
    )
    folder.add(
        "raw_activities", run(100, start=None, gear_id="", sport_type="TrailRun")
    )
    valid_df = folder.checked("stg_activities")
    assert values(
        valid_df, "activity_id", "avg_pace_min_per_km", "average_cadence"
    ) == [(100, 5.0, 170.0)]
    assert ("valid", 1) in values(
        folder.checked("run_exclusion_reasons"), "outcome", "activity_count"
    )


def test_interval_is_attributed_to_zone_of_later_sample(folder):
    heartrates = {
        0: 100.0,
        10: 144.0,
        13: 144.5,
        20: None,
        30: 145.0,
        35: math.nan,
        37: 220.0,
        40: 221.0,
        90_000: 150.0,
    }
    folder.add(
        "raw_streams",
        *(sample(1, offset, heartrate=rate) for offset, rate in heartrates.items()),
    )
    folder.add("raw_streams", sample(2, 0, heartrate=100.0))
    zone_seconds_df = zones.stg_heartrate_zones(
        folder.read("raw_streams"), zones.DEFAULT_ZONES
    )
    assert values(zone_seconds_df, "zone", "seconds_in_zone") == [
        ("Z1", 10),
        ("Z2", 17 + 89_960),
        ("Z5", 2),
    ]


def test_collect_zones_rejects_oversized_lookup(spark):
    lookup_df = spark.range(zones.MAX_ZONES + 1).selectExpr(
        "string(id) AS zone", "id AS min_hr", "id AS max_hr"
    )
    with pytest.raises(ValueError, match="zone lookup"):
        zones.collect_zones(lookup_df)


def test_date_dimension_matches_standard_library(spark):
    rows = sorted(
        records(gold.dim_date(spark, CALENDAR)), key=lambda row: row["date_day"]
    )
    assert len(rows) == 1736
    for row, day in zip(rows, CALENDAR.days(), strict=True):
        _, week, weekday = day.isocalendar()
        date_parts = [
            day.year,
            day.month,
            day.day,
            weekday,
            f"{day:%A}",
            weekday > 5,
            week,
            (day.month + 2) // 3,
        ]
        assert list(row.values()) == [day, *date_parts]


def test_runs_outside_calendar_produce_only_rest_days(folder):
    folder.add(
        "raw_activities",
        run(1, "2026-03-31 23:59"),
        run(2, "2027-05-20 00:00"),
        run(3, None),
    )
    assert (
        values(folder.checked("fct_daily_training_log"), "is_rest_day") == [True] * 414
    )
    assert folder.models(date(2026, 3, 1)).training_load.isEmpty()
    assert folder.models(CALENDAR.end).fct_daily_training_log.count() == CALENDAR.length
    with pytest.raises(ValueError, match="beyond the calendar"):
        folder.models(date(2031, 1, 1))


def test_week_spanning_new_year_is_split_unless_iso_year_is_enabled(folder):
    log_df = (
        folder.add("raw_activities", run(1, "2026-12-28"), run(2, "2027-01-01"))
        .models()
        .fct_daily_training_log
    )
    columns = "year", "week_start_date", "total_runs"
    split_df, iso_df = (
        gold.fct_weekly_summary(log_df, iso_year).filter("week_number = 53")
        for iso_year in (False, True)
    )
    assert values(split_df, *columns) == [
        (2026, date(2026, 12, 28), 1),
        (2027, date(2027, 1, 1), 1),
    ]
    assert values(iso_df, *columns) == [(2026, date(2026, 12, 28), 2)]


def test_initial_rolling_means_use_partial_windows(folder):
    training_load_df = folder.add(
        "raw_activities", run(1, "2026-04-01", distance=84_000.0)
    ).checked("training_load")
    daily_metrics = [
        metrics
        for _, *metrics in values(training_load_df, "date_day", "ctl", "atl", "tsb")
    ]
    expected = {
        0: [84, 84, 0],
        6: [12, 12, 0],
        7: [10.5, 0, 10.5],
        41: [2, 0, 2],
        42: [0, 0, 0],
    }
    assert {day: daily_metrics[day] for day in expected} == expected


def test_rolling_pace_window_includes_inactive_weeks(folder):
    folder.add(
        "raw_activities", run(1, "2026-04-01"), run(2, "2026-04-14", moving_time=3600)
    )
    paces = [
        pace
        for _, pace in values(
            folder.checked("pace_trend"), "week_start_date", "rolling_4w_pace"
        )
    ]
    assert paces[:7] == [5.0, 5.0, 5.5, 5.5, 6.0, 6.0, None]


def test_gps_points_require_both_coordinates_but_are_not_range_checked(folder):
    coords = [(1.0, None), (None, 1.0), (0.0, 0.0), (95.0, 200.0), (math.nan, 1.0)]
    samples = (
        sample(1, n, latitude=lat, longitude=lng, distance=n * 10.0)
        for n, (lat, lng) in enumerate(coords)
    )
    points_df = folder.add("raw_streams", *samples).query("stg_gps_points")
    assert values(points_df, "time_offset", "cumulative_distance_m") == [
        (2, 20),
        (3, 30),
        (4, 40),
    ]


def test_monthly_volume_uses_utc_boundaries_and_as_of_cutoff(folder):
    start_times = [
        "2027-04-30 23:59",
        "2027-05-01 00:00",
        "2027-05-19 23:59",
        "2027-05-20 00:00",
    ]
    volume_df = folder.add("raw_activities", *map(run, range(4), start_times)).query(
        "fct_monthly_volume"
    )
    months = values(
        volume_df,
        "month_start_date",
        "total_runs",
        "total_distance_km",
        "total_moving_time_min",
    )
    assert len(months) == 14
    assert months[-3:] == [
        (date(2027, 3, 1), 0, 0, 0),
        (date(2027, 4, 1), 1, 10, 50),
        (date(2027, 5, 1), 2, 20, 100),
    ]
