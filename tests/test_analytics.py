"""Test the analytics queries against their reference definitions on random rows that span block and cell boundaries."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

import pytest

from pacelake.analytics import duplicates, places, queries, sketches
from pacelake.operators.components import connected_components
from tests.builders import at, run, sample, read_table_rows
from tests.comparing import assert_same_rows, run_reference_sql, records, values


def make_noisy_recording(rng, activity_id):
    """Yield samples with long time gaps, sustained sensor dropouts, and a distance that stalls, jumps and decreases."""
    gaps = rng.choice([[1, 2, 5], [1, 700, 3000], [1, 5000, 40_000]])
    stride = rng.choice([3, 30, 300])
    time_offset = rng.randrange(-20_000, 20_000)
    metres = 0.0
    has_signal = True
    for _ in range(rng.choice([1, 2, 150, 400])):
        time_offset += rng.choice(gaps)
        metres += rng.choices(
            [rng.randrange(stride * 10) / 10, -stride, 900, -metres], [90, 8, 1, 1]
        )[0]
        has_signal ^= rng.random() < 0.15
        yield sample(
            activity_id,
            time_offset,
            distance=rng.choices([metres, None, math.nan], [20, 1, 1])[0],
            heartrate=(
                rng.randrange(260, 460) / 2
                if has_signal
                else rng.choice([None, math.nan])
            ),
            latitude=rng.choice(
                [None, 0.0, 91.0, rng.uniform(-80, 80), rng.uniform(-80, 80)]
            ),
            longitude=rng.choice(
                [math.nan, 0.0, rng.uniform(-180, 180), rng.uniform(-180, 180)]
            ),
            altitude=rng.choice(
                [None, math.nan, rng.uniform(0, 99), rng.uniform(0, 99)]
            ),
        )


@pytest.mark.parametrize(
    "name",
    ["stg_heartrate_zones", "sensor_coverage", "gps_track_summary", "best_efforts"],
)
def test_results_do_not_depend_on_time_blocks(folder, name):
    rng = random.Random(5)
    folder.add_zones()
    folder.add("raw_activities", *(run(key, athlete_id=key % 3) for key in range(55)))
    folder.add(
        "raw_streams",
        *(row for key in range(60) for row in make_noisy_recording(rng, key)),
    )
    assert folder.checked(name).count() > 20


def test_tied_best_efforts_use_earliest_start_and_all_count_as_records(folder):
    folder.add("raw_activities", run(1), run(2), run(3))
    for key, pace in ((1, 200), (2, 200), (3, 201)):
        folder.add(
            "raw_streams",
            *(
                sample(key, 16_000 + km * pace, distance=km * 1000 + 0.1)
                for km in range(4)
            ),
        )
    assert values(
        folder.checked("best_efforts"),
        "activity_id",
        "best_seconds",
        "start_offset",
        "is_record",
    ) == [
        (1, 200, 16_000, True),
        (2, 200, 16_000, True),
        (3, 201, 16_000, False),
    ]


@pytest.mark.parametrize("seconds", [600, 6000])
def test_duplicate_groups_include_transitive_matches(folder, seconds):
    rng = random.Random(seconds)
    distances = [
        0.01,
        0.04,
        0.1,
        1.9,
        2.0,
        9499.9,
        9500.0,
        10_000.0,
        *(rng.uniform(5000, 15_000) for _ in range(40)),
    ]
    starts = [
        at("2027-05-01") + timedelta(seconds=rng.randrange(0, seconds, 10))
        for _ in range(900)
    ]
    uploads = [
        run(n, athlete_id=n % 9, start_date=starts[n], distance=rng.choice(distances))
        for n in range(900)
    ]
    assert (
        folder.add("raw_activities", *uploads)
        .checked("duplicate_upload_groups")
        .count()
        > 100
    )


def test_duplicate_burst_and_long_chain_each_form_one_group(folder):
    burst = [run(key, distance=10_000 + key % 300 / 10) for key in range(20_000)]
    chain = [
        run(-step, start_date=at("2027-01-01") + timedelta(seconds=120 * step))
        for step in range(1, 2001)
    ]
    unmatched_run = run(
        -5000,
        start_date=chain[-1]["start_date"] + timedelta(seconds=120, microseconds=1),
    )
    groups_df = folder.add("raw_activities", *burst, *chain, unmatched_run).query(
        "duplicate_upload_groups"
    )
    assert values(groups_df.filter("NOT is_duplicate"), "group_id", "group_size") == [
        (-2000, 2000),
        (0, 20_000),
    ]


def test_place_clusters_connect_diagonally_but_not_across_sparse_cells_or_date_line(
    folder,
):
    dense = [
        "[-0.0005, -0.0005]",
        "[0.0005,0.0005]",
        "[0.0025, 0.0025]",
        "[10, 180]",
        "[10, -180]",
        "[10.001, -180]",
    ]
    # Synthetic invalid coordinates.
    invalid = ["[]", "[1, 2, 3]", "[91, 0]", '["1", "2"]', "[1, null]", "[1, 2", None]
    starts = (dense + invalid) * 3 + ["[0.0015, 0.0015]"] * 2
    folder.add(
        "raw_activities",
        *(
            run(n, athlete_id=n % 2, start_latlng=latlng)
            for n, latlng in enumerate(starts)
        ),
    )
    clusters = values(
        folder.query("start_place_clusters"),
        "cell_y",
        "cell_x",
        "activity_count",
        "athlete_count",
    )
    assert clusters == [
        (-1, -1, 6, 2),
        (2, 2, 3, 2),
        (10_000, -180_000, 6, 2),
        (10_000, 180_000, 3, 2),
    ]


def test_place_clusters_use_eight_connectivity_on_random_coordinates(folder):
    rng = random.Random(8)
    starts = [
        f"[{rng.uniform(-0.015, 0.015):.6f}, {rng.uniform(-0.015, 0.015):.6f}]"
        for _ in range(1700)
    ]
    folder.add(
        "raw_activities",
        *(
            run(n, athlete_id=n % 40, start_latlng=latlng)
            for n, latlng in enumerate(starts)
        ),
    )
    assert folder.checked("start_place_clusters").count() > 20


def encode_route(points):
    characters = []
    for start, end in pairwise([(0, 0), *points]):
        for delta in (end[0] - start[0], end[1] - start[1]):
            zigzag = 2 * delta if delta >= 0 else -2 * delta - 1
            while zigzag >= 32:
                zigzag, low_bits = divmod(zigzag, 32)
                characters.append(chr(95 + low_bits))
            characters.append(chr(63 + zigzag))
    return "".join(characters)


def test_polylines_round_trip_and_malformed_input_yields_no_rows(folder):
    rng = random.Random(6)
    points = [
        (rng.randrange(-(10**size), 10**size), rng.randrange(-9, 9))
        for size in rng.choices(range(10), k=20_000)
    ]
    # Synthetic malformed polylines: odd value count, truncated value, invalid characters, and an eight-character value.
    malformed = [None, "", "???", "??_", "?? ?", "??\n", "??é?", "_______??"]
    routes = [encode_route(points), *malformed]
    folder.add(
        "raw_activities",
        *(run(n, map_polyline=route) for n, route in enumerate(routes)),
    )
    decoded = values(
        folder.query("route_polyline_decode"),
        "activity_id",
        "point_no",
        "latitude",
        "longitude",
    )
    assert decoded == [
        (0, n, lat / 1e5, lng / 1e5) for n, (lat, lng) in enumerate(points, start=1)
    ]


def test_linear_fit_requires_five_runs_with_varying_pace(folder):
    collinear_runs = [
        run(n, moving_time=3000 + 600 * n, average_heartrate=170.0 - 8 * n)
        for n in range(5)
    ]
    folder.add("raw_activities", *collinear_runs)
    folder.add(
        "raw_activities",
        *(run(10 + n, athlete_id=2, moving_time=3000 + n * 60) for n in range(5)),
    )
    folder.add(
        "raw_activities",
        *(run(20 + n, athlete_id=3, average_heartrate=140.0 + n) for n in range(5)),
    )
    folder.add(
        "raw_activities",
        *(run(30 + n, athlete_id=4, moving_time=3000 + n * 60) for n in range(4)),
    )
    regressions = values(
        folder.checked("pace_heartrate_fit"),
        "athlete_id",
        "slope",
        "intercept",
        "correlation",
    )
    assert regressions == [(1, -8.0, 210.0, -1.0), (2, 0.0, 150.0, None)]


def assert_quantiles(rows, groups, group_keys, count_column, quantiles):
    assert len(rows) == len(groups)
    for row in rows:
        sorted_values = sorted(groups[tuple(row[key] for key in group_keys)])
        assert row[count_column] == len(sorted_values)
        for name, probability in quantiles.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            tolerance = 0.01 * len(sorted_values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(sorted_values)
                <= max_rank + tolerance
            )


def test_pace_quantiles_are_within_one_percent_rank_error(spark, large_data_dir):
    groups = defaultdict(list)
    for row in run_reference_sql(large_data_dir, "run_facts"):
        if row["date_day"] and date(2026, 4, 1) <= row["date_day"] <= date(2027, 5, 19):
            groups[row["date_day"].replace(day=1), row["workout_type"]].append(
                row["avg_pace_min_per_km"]
            )
    rows = records(queries.approx_pace_quantiles(spark, large_data_dir))
    assert_quantiles(
        rows,
        groups,
        ["month_start_date", "workout_type"],
        "run_count",
        sketches.PACE_QUANTILES,
    )


def test_heartrate_quantiles_are_within_one_percent_rank_error(spark, large_data_dir):
    athlete_by_activity = {
        row["activity_id"]: row["athlete_id"]
        for row in run_reference_sql(large_data_dir, "run_facts")
    }
    groups = defaultdict(list)
    for row in read_table_rows(large_data_dir, "raw_streams"):
        if (
            row["activity_id"] in athlete_by_activity
            and 30 <= (row["heartrate"] or 0) <= 220
        ):
            groups[(athlete_by_activity[row["activity_id"]],)].append(row["heartrate"])
    rows = records(queries.approx_heartrate_quantiles(spark, large_data_dir))
    assert_quantiles(
        rows, groups, ["athlete_id"], "sample_count", sketches.HEARTRATE_QUANTILES
    )


def test_approx_active_athlete_counts_are_within_five_percent(spark, large_data_dir):
    athletes_by_day = defaultdict(list)
    for fact in run_reference_sql(large_data_dir, "run_facts"):
        athletes_by_day[fact["date_day"]].append(fact["athlete_id"])
    rows = records(queries.approx_active_athletes(spark, large_data_dir))
    assert len(rows) == 414
    for row in rows:
        assert row["run_count"] == len(athletes_by_day[row["date_day"]])
        for name, days in sketches.ACTIVE_DAYS.items():
            active = {
                athlete
                for lag in range(days)
                for athlete in athletes_by_day[row["date_day"] - timedelta(days=lag)]
            }
            assert row[name] == pytest.approx(len(active), rel=0.05)


@pytest.mark.parametrize(
    ("module", "name"),
    [(duplicates, "duplicate_upload_groups"), (places, "start_place_clusters")],
)
def test_groups_match_reference_using_only_graph_contraction(
    spark, data_dir, monkeypatch, module, name
):
    monkeypatch.setattr(
        module, "connected_components", partial(connected_components, task_edges=0)
    )
    assert_same_rows(
        getattr(queries, name)(spark, data_dir), run_reference_sql(data_dir, name)
    )


def test_best_efforts_match_reference_across_arrow_batches(spark, data_dir, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    assert_same_rows(
        queries.best_efforts(spark, data_dir),
        run_reference_sql(data_dir, "best_efforts"),
    )


def test_busy_map_cells_include_frequent_cells_and_exclude_rare_cells(folder):
    counts = {
        (10.005, -0.005): 4986,
        (-90.0, 180.0): 10,
        (1.0, 0.0): 4,
        (0.0, 0.0): 50,
        (91.0, 0.0): 50,
    }
    positions = [position for position, count in counts.items() for _ in range(count)]
    folder.add(
        "raw_streams",
        *(
            sample(1, n, latitude=lat, longitude=lng)
            for n, (lat, lng) in enumerate(positions)
        ),
    )
    cells = values(
        folder.query("approx_busy_map_cells"),
        "cell_y",
        "cell_x",
        "sample_count",
        "total_samples",
    )
    assert cells == [(-9000, 18_000, 10, 5000), (1000, -1, 4986, 5000)]


def test_exponential_load_starts_at_zero_and_decays_without_cutoff(folder):
    folder.add(
        "raw_activities", run(1, "2026-03-31"), run(2, "2026-04-01", distance=42_000.0)
    )
    daily_load = values(
        folder.query("exponential_training_load"),
        "date_day",
        "fitness",
        "fatigue",
        "form",
    )
    assert daily_load[0] == (date(2026, 4, 1), 1, 6, -5)
    assert daily_load[1][1:3] == pytest.approx((41 / 42, 36 / 7))
    assert daily_load[-1][1] == pytest.approx((41 / 42) ** 413)
