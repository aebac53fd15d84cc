"""Quality gate that runs every suite and fails if any expectation fails."""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from importlib.resources.abc import Traversable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if

from pacelake.models.catalog import Models
from pacelake.quality.expectations import Suite, list_suite_files, suite_name
from pacelake.session import run_concurrently, create_local_df
from pacelake.warehouse import Warehouse

log = logging.getLogger(__name__)

VALIDATION_TABLE = "reports.validation"
FAILED_ROWS_TABLE = "reports.failed_rows"

_REPORT_SCHEMA = (
    "suite string, expectation string, column_name string, element_count bigint, null_count bigint, "
    "unexpected_count bigint, success boolean, gate_passed boolean"
)


class ExpectationResult(NamedTuple):
    """The result of one expectation. A suite that could not run produces a single result without counts."""

    suite: str
    expectation: str
    column_name: str | None = None
    element_count: int | None = None
    null_count: int | None = None
    unexpected_count: int | None = None

    @property
    def success(self) -> bool:
        return self.unexpected_count == 0


@dataclass(frozen=True)
class Verdict:
    """The combined results of all suites."""

    outcomes: list[ExpectationResult]

    @property
    def passed(self) -> bool:
        return all(result.success for result in self.outcomes)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per expectation, with the overall status in `gate_passed`."""
        rows = [(*result, result.success, self.passed) for result in self.outcomes]
        return create_local_df(spark, rows, _REPORT_SCHEMA)


def run_gate(models: Models, suites_dir: Traversable | None = None) -> Verdict:
    """Run all suites concurrently and log each failed expectation."""
    tasks = [
        partial(_try_run_suite, models, definition)
        for definition in list_suite_files(suites_dir)
    ]
    gate_result = Verdict(
        [
            result
            for results in run_concurrently(models.spark, tasks)
            for result in results
        ]
    )
    for result in gate_result.outcomes:
        if result.unexpected_count:
            log.warning(
                "Suite %(suite)s: %(expectation)s on %(column_name)s fails for %(unexpected_count)d rows",
                result._asdict(),
            )
    log.info("The quality gate %s", "passed" if gate_result.passed else "failed")
    return gate_result


def run_suite(df: DataFrame, suite: Suite) -> list[ExpectationResult]:
    """Evaluate a suite in one aggregation over only the referenced columns, plus one per `unique` expectation."""
    agg_exprs = [
        array(
            count("*"),
            count_if(col(expectation.column).isNull()),
            expectation.unexpected_count(df),
        )
        for expectation in suite.expectations
    ]
    results = zip(suite.expectations, df.agg(*agg_exprs).first(), strict=True)
    return [
        ExpectationResult(suite.name, expectation.kind, expectation.column, *counts)
        for expectation, counts in results
    ]


def write_failing_activities(
    warehouse: Warehouse, models: Models, suites_dir: Traversable | None = None
) -> DataFrame:
    """Write the activities that fail validation, with one row per activity and violated rule."""
    suites = [Suite.read(definition) for definition in list_suite_files(suites_dir)]
    failed_dfs = [
        suite.failing_rows(models[suite.table], ["activity_id", "athlete_id"])
        for suite in suites
    ]
    failures = reduce(DataFrame.unionByName, failed_dfs).select(
        "activity_id", "rule", "athlete_id", "suite", "observed"
    )
    written = warehouse.replace(FAILED_ROWS_TABLE, failures)
    warehouse.commit()
    return written


def _try_run_suite(models: Models, definition: Traversable) -> list[ExpectationResult]:
    """Run a suite, converting any exception into a failed result so that the other suites are still reported."""
    try:
        suite = Suite.read(definition)
        return run_suite(models[suite.table], suite)
    except Exception:
        log.exception("Suite %s could not run", suite_name(definition))
        return [ExpectationResult(suite_name(definition), "suite_runs")]
