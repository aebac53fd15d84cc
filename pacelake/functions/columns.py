"""Helpers for building projections."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select`, `agg` or `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark doesn't inline it into downstream filters."""
    return explode(array(expr))
