import json

from pacelake.quality import gate
from tests.builders import run, sample
from tests.comparing import values


def get_failed_expectations(gate_result):
    failed = [outcome for outcome in gate_result.outcomes if not outcome.success]
    return [
        (
            outcome.suite,
            outcome.expectation,
            outcome.column_name,
            outcome.unexpected_count,
        )
        for outcome in failed
    ]


def test_empty_warehouse_passes_quality_gate(folder):
    gate_result = gate.run_gate(folder.models())
    assert gate_result.passed
    assert len(gate_result.outcomes) == 8


def test_unexpected_rows_are_counted_logged_and_written(folder, warehouse, caplog):
    boundary_runs = [
        run(activity_id, moving_time=seconds)
        for activity_id, seconds in enumerate([1199, 1200, 18_000, 18_001])
    ]
    rides = [
        run(activity_id, sport_type="Ride") for activity_id in (7, 7, 7, None, None)
    ]
    models = folder.add(
        "raw_activities", *boundary_runs, *rides, run(8, start=None, sport_type=None)
    ).models()
    assert get_failed_expectations(gate.run_gate(models)) == [
        ("bronze", "not_null", "activity_id", 2),
        ("bronze", "unique", "activity_id", 3),
        ("bronze", "not_null", "start_date", 1),
        ("bronze", "not_null", "sport_type", 1),
        ("silver", "between", "avg_pace_min_per_km", 2),
    ]
    assert "between on avg_pace_min_per_km fails for 2 rows" in caplog.text
    assert values(gate.write_failing_activities(warehouse, models), "rule") == [
        *["activity_id_null"] * 2,
        *["activity_id_repeated"] * 3,
        *["pace_too_fast", "pace_too_slow", "sport_type_null", "start_date_null"],
    ]


def test_invalid_suite_fails_without_blocking_other_suites(folder, tmp_path):
    def make_suite_json(table, kind, column):
        return json.dumps(
            {"table": table, "expectations": [{"kind": kind, "column": column}]}
        )

    # Synthetic suite definitions; all but the last are deliberately invalid.
    definitions = {
        "cut_off": "{",
        "no_column": make_suite_json("raw_gear", "not_null", "colour"),
        "no_kind": make_suite_json("raw_gear", "pretty", "name"),
        "no_table": make_suite_json("raw_hats", "not_null", "name"),
        "sound": make_suite_json("raw_gear", "unique", "gear_id"),
    }
    for name, text in definitions.items():
        (tmp_path / f"{name}.json").write_text(text)
    gate_result = gate.run_gate(folder.models(), tmp_path)
    assert not gate_result.passed
    assert [outcome.success for outcome in gate_result.outcomes] == [
        False,
        False,
        False,
        False,
        True,
    ]


def test_audit_detects_duplicate_keys_and_orphan_rows(folder):
    folder.add(
        "raw_activities", run(1), run(1), run(2, gear_id=None), run(3, gear_id="")
    )
    folder.add("raw_streams", sample(1, 0), sample(1, 0), sample(9, 0), sample(9, 1))
    audit_df = folder.query("bronze_integrity_audit")
    assert audit_df.count() == 7
    assert values(
        audit_df.filter("NOT success"),
        "table_name",
        "check_name",
        "rows_checked",
        "bad_rows",
        "bad_keys",
    ) == [
        ("raw_activities", "duplicate_key", 4, 2, 1),
        ("raw_activities", "missing_parent", 4, 3, 2),
        ("raw_streams", "duplicate_key", 4, 2, 1),
        ("raw_streams", "missing_parent", 4, 2, 1),
    ]


def test_laps_are_reconciled_within_two_percent(folder):
    laps_by_activity = {
        1: [(1, 9800.0)],
        2: [(1, 9799.0)],
        3: [(1, 5000.0), (3, 5000.0)],
        4: [(0, 5000.0), (2, 5000.0)],
        5: [],
    }
    for activity_id, laps in laps_by_activity.items():
        folder.add("raw_activities", run(activity_id))
        for lap_index, metres in laps:
            folder.add(
                "raw_laps",
                {
                    "activity_id": activity_id,
                    "lap_index": lap_index,
                    "distance": metres,
                    "moving_time": 3000,
                },
            )
    statuses = [
        status
        for _, status in values(
            folder.checked("lap_totals_reconcile"), "activity_id", "status"
        )
    ]
    assert statuses == ["ok", "mismatch", "index_gap", "index_gap", "no_laps"]
