"""Check physical plans for performance problems that small datasets would not expose."""

import re

import pytest

from pacelake.dashboard import queries as dashboard
from pacelake.models.catalog import Models
from pacelake.partitioning import RangePartitioner
from pacelake.plans import archives
from pacelake.ready_made import QUERIES
from tests.builders import make_delivery, run, make_run_body, sample
from tests.comparing import get_physical_plan, values

LAZY_PACKAGES = (
    "pacelake.sources",
    "pacelake.dashboard",
    "pacelake.analytics",
    "pacelake.quality",
)


@pytest.fixture(autouse=True)
def unabridged_scans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if QUERIES[name].__module__.startswith(LAZY_PACKAGES)],
)
def test_plan_has_no_cross_join_row_wise_udf_or_single_partition_window(
    spark, data_root, name
):
    plan = get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"(Sort|Window) .*\n(.*Project .*\n)?.*Exchange SinglePartition", plan
    )


@pytest.mark.parametrize(
    "model",
    ["fct_monthly_volume", "training_load", "pace_trend", "stg_heartrate_zones"],
)
def test_model_uses_one_scan_and_two_shuffles(spark, data_dir, model):
    plan = get_physical_plan(Models.over_folder(spark, data_dir)[model])
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_heartrate_zones_scan_is_pruned_to_three_columns(spark, data_dir):
    plan = get_physical_plan(Models.over_folder(spark, data_dir).stg_heartrate_zones)
    assert (
        "ReadSchema: struct<activity_id:bigint,time_offset:int,heartrate:double>"
        in plan
    )


def test_dashboard_filters_are_pushed_down(spark, data_dir):
    pushed_filters = re.search(
        r"PushedFilters: .*ReadSchema",
        get_physical_plan(dashboard.pace_heartrate_points(spark, data_dir)),
    )[0]
    assert "GreaterThanOrEqual(start_date" in pushed_filters
    assert "EqualTo(sport_type,Run)" in pushed_filters


def test_lookup_pushes_down_partition_ranges(spark, warehouse):
    warehouse.replace(
        "test.numbers", spark.range(100), RangePartitioner("id", least_bits=2)
    )
    plan = get_physical_plan(warehouse.lookup("test.numbers", spark.range(41, 90, 40)))
    range_filters = (
        f"And(GreaterThanOrEqual(id,{low}),LessThanOrEqual(id,{low + 3}))"
        for low in (40, 80)
    )
    assert f"Or({','.join(range_filters)})" in plan
    assert warehouse.lookup("test.numbers", spark.range(0)).isEmpty()


def test_sync_report_scans_only_selected_sample_and_lap_partitions(folder):
    folder.add("raw_activities", run(1)).add(
        "raw_streams", sample(1, 0), sample(1 << 30, 0)
    )
    folder.add("activity_payloads", make_delivery(1, make_run_body(1 << 30)))
    scans = re.findall(
        r"FileScan .*raw_(?:streams|laps).*",
        get_physical_plan(folder.checked("daily_sync")),
    )
    assert scans
    assert all(f"GreaterThanOrEqual(activity_id,{1 << 30})" in scan for scan in scans)


def test_samples_are_filtered_to_valid_runs_before_sort(spark, data_dir):
    for result_df in (
        dashboard.zone_minutes(spark, data_dir),
        Models.over_folder(spark, data_dir).hr_zone_distribution,
    ):
        plan = get_physical_plan(result_df)
        assert (
            plan.index("lag(time_offset")
            < plan.index("LeftSemi")
            < plan.index("raw_streams")
        )


def test_long_run_is_shuffled_once_by_block_when_broadcast_is_disabled(
    folder, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    folder.add_zones().add("raw_activities", run(1), run(2, sport_type="Ride"))
    for activity_id in (1, 2, 3):
        folder.add(
            "raw_streams",
            *(sample(activity_id, 5000 * step, heartrate=150.0) for step in range(101)),
        )
    result_df = folder.models().hr_zone_distribution
    plan = get_physical_plan(result_df)
    window_input_plan = plan[plan.index("lag(time_offset") : plan.index("raw_streams")]
    (shuffle,) = re.findall("Exchange .*", window_input_plan)
    assert re.search(
        r"hashpartitioning\(activity_id#\w+, (block|shiftright\(time_offset)", shuffle
    )
    assert window_input_plan.count("Sort [") == 1
    assert values(result_df, "zone", "total_seconds_in_zone") == [("Z2", 500_000)]


def test_parse_files_temporarily_reduces_reader_batch_size(
    spark, folder, warehouse, monkeypatch
):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []
    monkeypatch.setattr(
        warehouse, "commit", lambda: batch_sizes.append(spark.conf.get(config_key))
    )
    archives.parse_files(warehouse, "gpx", folder.read("gpx_files"))
    assert [*batch_sizes, spark.conf.get(config_key)] == ["128", "4096"]


@pytest.mark.parametrize("name", ["land_activities", "land_laps", "land_gear"])
def test_json_body_is_parsed_once(spark, data_dir, name):
    assert get_physical_plan(QUERIES[name](spark, data_dir)).count("from_json(") == 1
