"""Incremental refresh of the training load table."""

from datetime import date

from pyspark.sql.functions import col

from pacelake.models.catalog import Models
from pacelake.periods import CALENDAR, STORED_AS_OF
from pacelake.plans import bronze, load_refresh
from pacelake.plans.load_refresh import (
    TRAINING_LOAD_TABLE,
    apply_edits,
    refresh_training_load,
)
from pacelake.sources.tables import InputFolder
from tests.builders import at, run
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    values,
)

DAYS = CALENDAR.until(STORED_AS_OF)


def count_actions(changes_df):
    return values(
        changes_df.groupBy("athlete_id", "action").count(),
        "athlete_id",
        "action",
        "count",
    )


def test_incremental_refresh_matches_full_rebuild(
    spark, folder, warehouse, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    early = {"ingested_at": at("2027-05-01")}
    late = {"ingested_at": at("2027-05-02")}
    folder.add(
        "raw_activities",
        run(1, "2026-06-01", name="before the edit", **early),
        run(1, "2026-09-01", **late),
        run(2, "2026-05-20", **early),
        run(3, "2027-04-20", athlete_id=2, **early),
        run(4, "2027-05-10", athlete_id=2, **early),
        run(5, None, athlete_id=3, **late),
        run(6, "2026-03-30", athlete_id=2, **late),
        run(7, "2027-03-21", athlete_id=4, **early),
    )
    activities_df = folder.read("raw_activities")
    plans = []
    original_fn = load_refresh._catch_up
    monkeypatch.setattr(
        load_refresh,
        "_catch_up",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_fn(*args),
    )
    current_df = activities_df.filter("name <> 'before the edit'")
    initial_df = activities_df.filter(col("ingested_at") == early["ingested_at"])
    refresh_training_load(warehouse, initial_df, DAYS.until(date(2027, 4, 30)))
    assert count_actions(
        refresh_training_load(warehouse.reopen(), current_df, DAYS)
    ) == [
        (1, "insert", 19),
        (1, "update", 84),
        (2, "insert", 19),
        (3, "insert", 414),
        (4, "insert", 19),
    ]
    assert "GreaterThan(ingested_at," in plans[0]
    assert refresh_training_load(warehouse.reopen(), current_df, DAYS).isEmpty()
    rebuilt_df = Models(spark, lambda _: current_df, STORED_AS_OF).training_load
    assert_same_rows(warehouse.reopen().read(TRAINING_LOAD_TABLE), rebuilt_df)


def test_affected_row_counts_for_each_edit_type(folder):
    def make_edit(edit_id, activity_id, start="2027-05-10 08:00", **columns):
        overrides = {
            "athlete_id": activity_id,
            "ingested_at": at("2027-05-01"),
            **columns,
        }
        return {"edit_id": edit_id, **run(activity_id, start, **overrides)}

    folder.add("raw_activities", *(run(i, athlete_id=i) for i in range(1, 6)))
    folder.add(
        "activity_edits",
        *[make_edit(1, 1, "2026-04-01")] * 2,
        make_edit(2, 2, name="Renamed"),
        *(make_edit(3, 3, distance=1.0), make_edit(4, 3)),
        make_edit(5, 4, athlete_id=6),
        make_edit(6, 5, None),
    )
    assert count_actions(
        folder.checked("training_load_after_edits").filter("action != 'keep'")
    ) == [
        (1, "update", 42 + 10),
        (4, "delete", 414),
        (5, "update", 10),
        (6, "insert", 414),
    ]


def test_apply_edits_handles_out_of_order_and_interrupted_batches(
    spark, data_dir, warehouse, stop_at_commit
):
    inputs = InputFolder(spark, data_dir)
    bronze.adopt_tables(warehouse, inputs)
    refresh_training_load(warehouse, inputs.read("raw_activities"), DAYS)
    odd_df, even_df = (
        inputs.read("activity_edits").filter(col("edit_id") % 2 == parity)
        for parity in (1, 0)
    )
    apply_edits(warehouse.reopen(), odd_df, DAYS)
    with stop_at_commit(0):
        apply_edits(warehouse.reopen(), even_df, DAYS)
    apply_edits(warehouse.reopen(), even_df, DAYS)
    expected = [
        row
        for row in run_reference_sql(data_dir, "training_load_after_edits")
        if row.pop("action") != "delete"
    ]
    assert_same_rows(warehouse.reopen().read(TRAINING_LOAD_TABLE), expected)
