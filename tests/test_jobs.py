import pytest
from pyspark.sql.functions import lit

from pacelake import plain_sql
from pacelake.dashboard.selection import Selection
from pacelake.models import gold
from pacelake.models.catalog import Models
from pacelake.periods import STORED_AS_OF, SYNCED_AS_OF
from pacelake.plans import bronze, build, ingest, publish, queries, workflows
from pacelake.ready_made import QUERIES
from pacelake.schemas import BRONZE_KEYS
from pacelake.sources.tables import InputFolder
from tests.builders import (
    InputFolderBuilder,
    make_delivery,
    simulate_executor_loss,
    make_recording,
    run,
    make_run_body,
    read_table_rows,
)
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    records,
    run_sql,
    values,
)

FIXED_ROW_COUNTS = {
    "quality_gate": 8,
    "bronze_integrity_audit": 7,
    "warehouse_build": 13,
    "dashboard_publish": 18,
    "approx_active_athletes": 414,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_every_query_handles_empty_tables(folder, name):
    assert len(records(folder.query(name))) == FIXED_ROW_COUNTS.get(name, 0)


def test_backfill_workflow_returns_weekly_summary_of_backfilled_activities(
    spark, data_dir
):
    backfill_sql = f"""
        SELECT * REPLACE (start_date AT TIME ZONE 'UTC' AS start_date, ingested_at AT TIME ZONE 'UTC' AS ingested_at)
        FROM ({plain_sql.statement("backfilled_activities")})
    """
    weekly_sql = plain_sql.statement("fct_weekly_summary").replace(
        str(STORED_AS_OF), str(SYNCED_AS_OF)
    )
    gate_sql = f"SELECT bool_and(success) FROM ({plain_sql.statement('quality_gate')})"
    expected_sql = f"WITH raw_activities AS ({backfill_sql}) SELECT *, ({gate_sql}) AS gate_passed FROM ({weekly_sql})"
    assert_same_rows(
        queries.backfill_workflow(spark, data_dir), run_sql(data_dir, expected_sql)
    )


def test_nightly_workflow_merges_selected_deliveries_and_rebuilds_models(
    spark, data_dir, folder, warehouse
):
    newest_activities = run_reference_sql(data_dir, "newest_activities")
    for feed, statement, key in (
        ("activity_payloads", "activity_deliveries", "activity_id"),
        ("stream_payloads", "sensor_deliveries", "activity_id"),
        ("gear_payloads", "gear_deliveries", "gear_id"),
    ):
        selected_ids = set(values(newest_activities, key))
        delivery_ids = {
            row["delivery_id"]
            for row in run_reference_sql(data_dir, statement)
            if row[key] in selected_ids
        }
        folder.add(
            feed,
            *(
                row
                for row in read_table_rows(data_dir, feed)
                if row["delivery_id"] in delivery_ids
            ),
        )
    merged = InputFolderBuilder.empty(spark, f"{folder.path}-merged").add(
        "hr_zones", *read_table_rows(data_dir, "hr_zones")
    )
    inputs = InputFolder(spark, data_dir)
    bronze.adopt_tables(warehouse, inputs)
    ingest.sync_newest(warehouse, inputs)
    for name in BRONZE_KEYS:
        expected = run_reference_sql(
            folder.add(name, *read_table_rows(data_dir, name)).path,
            name.replace("raw_", "upsert_"),
        )
        assert_same_rows(bronze.read_table(warehouse, name), expected)
        merged.add(name, *expected)

    training_load_sql = plain_sql.statement("training_load").replace(
        str(STORED_AS_OF), str(SYNCED_AS_OF)
    )
    summary_sql = f"""
        SELECT athlete_id, count(*) AS total_runs, sum(distance_km) AS total_distance_km, ctl, atl, tsb,
               coalesce(sum(seconds), 0)::BIGINT AS zone_seconds,
               (SELECT bool_and(success) FROM ({plain_sql.statement("quality_gate")})) AS gate_passed
        FROM ({plain_sql.statement("run_facts")})
        JOIN (FROM ({training_load_sql}) WHERE date_day = '{SYNCED_AS_OF}') USING (athlete_id)
        LEFT JOIN (
            SELECT activity_id, sum(seconds_in_zone) AS seconds
            FROM ({plain_sql.statement("stg_heartrate_zones")})
            GROUP BY activity_id
        ) USING (activity_id)
        GROUP BY athlete_id, ctl, atl, tsb
    """
    assert_same_rows(
        queries.nightly_workflow(spark, data_dir), run_sql(merged.path, summary_sql)
    )


def test_published_datasets_match_reference_sql(spark, data_dir, warehouse):
    inputs = InputFolder(spark, data_dir)
    bronze.adopt_tables(warehouse, inputs)
    build.build_models(warehouse, STORED_AS_OF, inputs.read("hr_zones"))
    publish.publish_dashboard(
        warehouse, Selection(Models.stored_in(warehouse.reopen(), STORED_AS_OF))
    )
    summary = {
        row["dataset"]: row
        for row in records(queries.dashboard_publish(spark, data_dir))
    }
    for name, dataset in publish.DATASETS.items():
        expected = run_reference_sql(data_dir, name)
        assert_same_rows(warehouse.read(dataset.table), expected)
        athlete_count = (
            len({row["athlete_id"] for row in expected})
            if "athlete_id" in expected[0]
            else None
        )
        assert (summary[name]["row_count"], summary[name]["athlete_count"]) == (
            len(expected),
            athlete_count,
        )

    athlete_id = min(values(run_reference_sql(data_dir, "zone_minutes"), "athlete_id"))
    zones = [
        row["zone"]
        for row in records(
            publish.read_page_rows(warehouse, "zone_minutes", athlete_id, "1 year")
        )
    ]
    assert zones == sorted(set(zones), reverse=True) != sorted(zones)


@pytest.mark.parametrize("commits_before_stop", [0, 1, 2])
def test_nightly_workflow_recovers_from_failure_in_any_stage(
    folder, warehouse, stop_at_commit, commits_before_stop
):
    folder.add("raw_activities", run(1, "2027-05-01"), run(2, None)).add_zones()
    folder.add(
        "activity_payloads",
        make_delivery(1, make_run_body(1, "2027-05-25T08:00:00Z", distance=21_000.0)),
    )
    folder.add(
        "stream_payloads", make_recording(1, 1, time=[0, 60], heartrate=[120, 130])
    )
    bronze.adopt_tables(warehouse, folder)
    warehouse.commit()
    with stop_at_commit(commits_before_stop):
        workflows.run_nightly(warehouse.reopen(), folder, SYNCED_AS_OF)
    models, gate_result = workflows.run_nightly(
        warehouse.reopen(), folder, SYNCED_AS_OF
    )
    summary = values(
        workflows.summarize_athletes(models),
        "total_runs",
        "total_distance_km",
        "ctl",
        "atl",
        "zone_seconds",
    )
    assert summary == [(2, 31.0, 0.5, 3.0, 60)]
    assert not gate_result.passed
    assert values(
        warehouse.reopen().read("reports.validation").filter("NOT success"),
        "column_name",
    ) == ["start_date"]


def test_failed_build_validation_preserves_previous_build(
    folder, warehouse, monkeypatch
):
    bronze.adopt_tables(warehouse, folder.add("raw_activities", run(1)))
    initial_summary = records(
        build.summarize_build(build.build_models(warehouse, STORED_AS_OF))
    )
    original_model = gold.fct_activities
    monkeypatch.setattr(
        gold,
        "fct_activities",
        lambda *dfs: original_model(*dfs).withColumn("distance_km", lit(-1.0)),
    )
    with pytest.raises(build.BuildValidationError):
        build.build_models(warehouse.reopen(), SYNCED_AS_OF)
    assert_same_rows(
        build.summarize_build(Models.stored_in(warehouse.reopen(), STORED_AS_OF)),
        initial_summary,
    )


@pytest.mark.parametrize(
    "name",
    [
        "activity_list",
        "best_efforts",
        "duplicate_upload_groups",
        "start_place_clusters",
    ],
)
def test_query_results_survive_executor_loss(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    rows_before = records(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, rows_before)
