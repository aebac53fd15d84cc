"""Tests for querying warehouse tables through named SQL views."""

from datetime import date

import pytest

from pacelake.models.catalog import LAYER_BY_TABLE, TABLES_BY_LAYER, get_table_name
from pacelake.models.views import StatementError, attach_warehouse, run_statement
from pacelake.periods import STORED_AS_OF, SYNCED_AS_OF
from pacelake.plans import bronze, build, ingest
from pacelake.sources.tables import InputFolder
from pacelake.warehouse import Warehouse
from tests.builders import run
from tests.comparing import assert_same_rows, values


def test_views_match_model_schemas_and_rows(spark, data_root, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% ours"))
    inputs = InputFolder(spark, f"{data_root}/sf0.001")
    bronze.adopt_tables(warehouse, inputs)
    ingest.merge_recordings(warehouse, inputs, ingest.LoadOptions(positions=True))
    models = build.build_models(warehouse, STORED_AS_OF, inputs.read("hr_zones"))
    for name in LAYER_BY_TABLE:
        assert spark.table(get_table_name(name)).dtypes == models[name].dtypes
        assert_same_rows(spark.table(get_table_name(name)), models[name])
    assert "api" in values(
        spark.sql("SELECT source FROM silver.stg_gps_points"), "source"
    )


def test_views_survive_interrupted_build_and_can_be_reattached(
    spark, folder, warehouse, stop_at_commit
):
    sql_injection = "x' OR '1' = '1"
    folder.add(
        "raw_activities",
        run(1, name=sql_injection),
        run(2, name="Race"),
        run(3, "2026-05-01", name="Race"),
        run(4),
    )
    bronze.adopt_tables(warehouse, folder)
    build.build_models(warehouse, STORED_AS_OF)
    with stop_at_commit(0):
        build.build_models(warehouse.reopen(), SYNCED_AS_OF)
    assert (
        spark.sql("SELECT max(date_day) FROM metrics.training_load").first()[0]
        == STORED_AS_OF
    )

    for layer in TABLES_BY_LAYER:
        spark.sql(f"DROP DATABASE {layer} CASCADE")
    statement = "SELECT * FROM gold.fct_activities WHERE array_contains(:names, name) AND date_day >= :since"
    parameters = {
        "names": ["Race", sql_injection, "morning loop"],
        "since": date(2027, 1, 1),
    }
    with pytest.raises(StatementError, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_statement(spark, statement, parameters)
    attach_warehouse(warehouse.reopen())
    assert values(
        run_statement(spark.newSession(), statement, parameters), "activity_id"
    ) == [1, 2]
    assert run_statement(spark, statement, parameters | {"names": []}).isEmpty()
