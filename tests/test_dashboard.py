from datetime import date

from pacelake.dashboard import explorer, load, overview, performance
from pacelake.dashboard.selection import Selection
from pacelake.periods import Period
from tests.builders import run, make_gear
from tests.comparing import values


def test_kpi_cards_compare_with_previous_period(folder):
    folder.add(
        "raw_activities",
        run(
            1,
            "2027-05-13 00:00",
            distance=12_500.0,
            moving_time=3375,
            total_elevation_gain=1234.5,
        ),
        run(2, "2027-05-12 23:59", moving_time=3376),
        run(3, sport_type="TrailRun", athlete_id=2),
    )
    cards_df = folder.checked("kpi_cards").filter("preset = '7 days'")
    assert values(
        cards_df.filter("athlete_id = 1"), "metric", "value_text", "delta_text", "trend"
    ) == [
        ("distance", "12.5 km", "25.0%", "better"),
        ("duration", "0.9 hrs", "0.0%", "flat"),
        ("elevation", "1,235 m", None, "flat"),
        ("pace", "4:30", "1:07 faster", "better"),
        ("runs", "1", "0.0%", "flat"),
    ]
    assert values(cards_df.filter("athlete_id = 2"), "value_text") == [
        "0",
        "0 m",
        "0.0 hrs",
        "0.0 km",
        "0:00",
    ]


def test_large_totals_round_half_up_regardless_of_summation_order(folder):
    elevation_gains = [700.1, 700.2, 700.3, 700.4]
    for athlete_id, gain in enumerate(elevation_gains):
        runs = [
            run(
                athlete_id * 100_000 + n,
                athlete_id=athlete_id,
                total_elevation_gain=gain,
            )
            for n in range(1, 20_001)
        ]
        folder.add(
            "raw_activities",
            *runs,
            run(athlete_id * 100_000, athlete_id=athlete_id, total_elevation_gain=0.5),
        )
    cards_df = folder.query("kpi_cards").filter(
        "preset = '30 days' AND metric = 'elevation'"
    )
    assert values(cards_df, "value_text") == [
        "14,002,001 m",
        "14,004,001 m",
        "14,006,001 m",
        "14,008,001 m",
    ]


def test_empty_filter_selects_all_activities(folder):
    folder.add(
        "raw_activities",
        run(1, name="Tempo"),
        run(2, sport_type="TrailRun"),
        run(3, "2027-04-01"),
    )
    models = folder.models()

    def get_selected_ids(**filters):
        selection = Selection(models, **filters)
        activity_ids = values(
            performance.pace_heartrate_points(selection), "activity_id"
        )
        assert activity_ids == values(explorer.activity_list(selection), "activity_id")
        return activity_ids

    assert get_selected_ids() == [1, 3]
    assert get_selected_ids(sports=[]) == [1, 2, 3]
    assert get_selected_ids(workout_types=["Tempo"]) == [1]
    assert get_selected_ids(period=Period(date(2027, 4, 1), date(2027, 4, 1))) == [3]


def test_heatmap_and_activity_list_format_same_pace_differently(folder):
    folder.add(
        "raw_activities",
        run(1, name="Tempo", moving_time=3060),
        run(2, name=None, moving_time=3060),
    )
    cells_df = folder.checked("activity_heatmap").filter("distance_km > 0")
    assert values(cells_df, "workout_types", "pace_text") == [
        ("Base Run, Tempo", "5:06 /km")
    ]
    assert values(folder.checked("activity_list"), "list_no", "pace_text", "label") == [
        (1, "5:05", "2027-05-10 - None (10.0km)"),
        (2, "5:05", "2027-05-10 - Tempo (10.0km)"),
    ]


def test_risk_periods_end_on_first_safe_day_or_stay_open(folder):
    distances = {
        "2026-05-24": 400_000.0,
        "2026-10-01": 336_000.0,
        "2027-01-10": 420_000.0,
        "2027-05-18": 378_000.0,
    }
    folder.add(
        "raw_activities",
        *(
            run(n, day, distance=metres)
            for n, (day, metres) in enumerate(distances.items())
        ),
    )
    assert values(
        folder.checked("ramp_risk_periods"),
        "start_date",
        "end_date",
        "is_open",
        "risk_days",
    ) == [
        (date(2026, 5, 27), date(2026, 5, 31), False, 4),
        (date(2027, 1, 10), date(2027, 1, 17), False, 7),
        (date(2027, 5, 18), date(2027, 5, 19), True, 2),
    ]


def test_ten_day_range_has_ramp_rate_but_null_previous_week_rate(folder):
    models = folder.add(
        "raw_activities", run(1, "2027-01-09", distance=42_000.0)
    ).models(date(2027, 1, 10))
    status_df = load.form_status(Selection(models)).filter(
        "preset IN ('7 days', 'YTD', '30 days')"
    )
    assert values(status_df, "preset", "ramp_rate", "ramp_before") == [
        ("30 days", 1.0, 0.0),
        ("7 days", None, 0.0),
        ("YTD", 1.0, None),
    ]


def test_ramp_axis_includes_ramp_starting_on_first_day_of_range(folder):
    models = folder.add(
        "raw_activities", run(1, "2027-01-05", distance=420_000.0)
    ).models(date(2027, 1, 8))
    axes_df = load.load_chart_ranges(Selection(models)).filter(
        "preset IN ('7 days', 'YTD')"
    )
    assert values(axes_df, "preset", "ramp_min", "ramp_max") == [
        ("7 days", None, None),
        ("YTD", 0.0, 11.0),
    ]


def test_weekly_pace_is_null_for_partial_first_week(folder):
    models = folder.add(
        "raw_activities", run(1, "2026-04-02"), run(2, "2026-04-06")
    ).models(date(2026, 4, 7))
    trend_df = performance.pace_trend_by_range(Selection(models)).filter(
        "preset = '7 days'"
    )
    assert [pace for _, pace in values(trend_df, "point_date", "weekly_pace")] == [
        None
    ] * 5 + [5.0] * 2


def test_calendar_grid_keeps_later_day_on_cell_collision(folder):
    folder.add(
        "raw_activities",
        run(1, "2028-01-02", distance=1000.0),
        run(2, "2028-12-31", distance=2000.0),
    )
    grid_df = overview.calendar_grid(Selection(folder.models(date(2028, 12, 31))))
    assert values(grid_df.filter("week_label = '2028-W52'"), "week_index", "sun") == [
        (0, 2.0)
    ]


def test_gear_is_annotated_in_week_usage_stops(folder):
    gear = [
        make_gear("a", "Old", retired=True),
        make_gear("b", "Spare"),
        make_gear("unused", "Spare", retired=True),
    ]
    folder.add("raw_gear", *gear, make_gear("c", "New"), make_gear("d", "New"))
    gear_dates = [
        ("a", "2027-04-05"),
        ("b", "2027-04-11"),
        ("c", "2027-04-19"),
        ("d", "2027-04-20"),
        ("d", "2027-05-03"),
    ]
    folder.add(
        "raw_activities",
        *(run(n, day, gear_id=gear_id) for n, (gear_id, day) in enumerate(gear_dates)),
    )
    usage = values(
        folder.checked("gear_weekly_usage"),
        "gear_name",
        "week_start",
        "distance_km",
        "note",
    )
    assert [(name, km, note) for name, _, km, note in usage] == [
        *[("New", 20, ""), ("New", 10, "")],
        *[("Old", 10, ""), ("Old", 0, "retired"), ("Old", 0, "")],
        *[("Spare", 10, ""), ("Spare", 0, "benched"), ("Spare", 0, "")],
    ]


def test_wear_band_lower_bounds_are_inclusive(folder):
    metres = {"ok": 489_999.0, "warning": 490_000.0, "replace": 700_000.0}
    folder.add("raw_gear", *(make_gear(name, name) for name in [*metres, "unused"]))
    folder.add(
        "raw_activities",
        *(run(n, gear_id=name, distance=metres[name]) for n, name in enumerate(metres)),
    )
    assert values(folder.checked("gear_wear"), "name", "wear_band") == [
        (name, name) for name in sorted(metres)
    ]


def test_split_analysis_uses_rounded_values(folder):
    laps = [
        (1000.0, 315),
        (1000.0, 624),
        (40.0, 1),
        (1000.0, None),
        (1000.0, 0),
        (None, 300),
    ]
    for index, (metres, seconds) in enumerate(laps, start=1):
        folder.add(
            "raw_laps",
            {
                "activity_id": 1,
                "lap_index": index,
                "distance": metres,
                "moving_time": seconds,
            },
        )
    assert values(
        folder.checked("split_analysis"), "lap_index", "width_pct", "pace_text"
    ) == [
        (1, 100.0, "5:12"),
        (2, 50.0, "10:24"),
        (4, 0.0, None),
        (5, 0.0, "0:00"),
    ]
