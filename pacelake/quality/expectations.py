"""Column-level expectations and JSON-defined expectation suites."""

import json
from dataclasses import dataclass
from functools import reduce
from importlib.resources import files
from importlib.resources.abc import Traversable
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from pacelake.operators.groups import join_skewed

EXPECTATION_KINDS = ("not_null", "unique", "between", "not_negative")


@dataclass(frozen=True)
class Expectation:
    """A constraint on a single column. Only `not_null` fails on nulls, and bounds are inclusive."""

    kind: str
    column: str
    lowest: float | None = None
    highest: float | None = None
    rule_below: str | None = None
    rule_above: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in EXPECTATION_KINDS:
            raise ValueError(f"Unknown kind of expectation: {self.kind}")

    def rules(self) -> dict[str, Column]:
        """Return the row-level failure conditions by rule name. `unique` has none."""
        value = col(self.column)
        match self.kind:
            case "not_null":
                return {f"{self.column}_null": value.isNull()}
            case "not_negative":
                return {f"{self.column}_negative": value < 0}
            case "between":
                return {
                    self.rule_below
                    or f"{self.column}_too_low": value < lit(self.lowest),
                    self.rule_above
                    or f"{self.column}_too_high": value > lit(self.highest),
                }
        return {}

    def breaches(self) -> list[Column]:
        """Return one column per rule: a struct of the rule name and observed value if violated, otherwise null."""
        observed = lit(None) if self.kind == "not_null" else col(self.column)
        return [
            when(is_violation, _breach(rule, observed))
            for rule, is_violation in self.rules().items()
        ]

    def unexpected_count(self, df: DataFrame) -> Column:
        """Return an aggregate that counts the failing rows in `df`, including every occurrence of a duplicate."""
        if self.kind == "unique":
            return zeroifnull(self.repeated_values(df).agg(F.sum("copies")).scalar())
        return count_if(reduce(or_, self.rules().values()))

    def repeated_values(self, df: DataFrame) -> DataFrame:
        """Return the column's duplicate non-null values, with their counts in `copies`."""
        value_counts = (
            df.dropna(subset=self.column)
            .groupBy(self.column)
            .agg(count("*").alias("copies"))
        )
        return value_counts.filter(col("copies") > 1)


@dataclass(frozen=True)
class Suite:
    """A set of expectations for one table or model."""

    name: str
    table: str
    expectations: tuple[Expectation, ...]

    @classmethod
    def read(cls, definition: Traversable) -> "Suite":
        """Load a JSON definition. The suite is named after the file."""
        config = json.loads(definition.read_text(encoding="utf-8"))
        expectations = tuple(Expectation(**fields) for fields in config["expectations"])
        return cls(suite_name(definition), config["table"], expectations)

    def failing_rows(self, df: DataFrame, id_columns: list[str]) -> DataFrame:
        """Return one row per input row and violated rule. `observed` is set only for out-of-range values."""
        violations = [
            violation
            for expectation in self.expectations
            for violation in expectation.breaches()
        ]
        failed_dfs = (
            [df.select(*id_columns, inline(array_compact(array(*violations))))]
            if violations
            else []
        )
        for expectation in self.expectations:
            if expectation.kind == "unique":
                duplicates = join_skewed(
                    df, expectation.repeated_values(df), [expectation.column], "semi"
                )
                unique_violation = _breach(f"{expectation.column}_repeated", lit(None))
                failed_dfs.append(
                    duplicates.withColumn("_breach", unique_violation).select(
                        *id_columns, "_breach.*"
                    )
                )
        return reduce(DataFrame.unionByName, failed_dfs).withColumn(
            "suite", lit(self.name)
        )


def suite_name(definition: Traversable) -> str:
    return definition.name.removesuffix(".json")


def list_suite_files(suites_dir: Traversable | None = None) -> list[Traversable]:
    """List the JSON files in a directory, defaulting to the suites bundled with this package."""
    entries = (suites_dir or files(__package__) / "suites").iterdir()
    definitions = sorted(
        (entry for entry in entries if entry.name.endswith(".json")), key=suite_name
    )
    if not definitions:
        raise FileNotFoundError(f"No suite definitions in {suites_dir}")
    return definitions


def _breach(rule: str, observed: Column) -> Column:
    return struct(lit(rule).alias("rule"), observed.cast("double").alias("observed"))
