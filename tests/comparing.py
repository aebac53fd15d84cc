"""Helpers for comparing query results with each other, with reference SQL and with expected rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pacelake import plain_sql


def records(result):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def values(result, *columns):
    """Return the given columns of all rows, sorted with nulls first: scalars for one column, otherwise tuples."""
    rows = sorted(
        (tuple(row[name] for name in columns) for row in records(result)), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_reference_sql(data_dir, name):
    """Run a query's reference SQL in DuckDB and return the rows."""
    return run_sql(data_dir, plain_sql.statement(name))


def assert_same_rows(actual, expected):
    """Assert equality, ignoring row order, column order and float differences from the ninth decimal place on."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(
        expected[0]
    ), f"columns differ: {set(actual[0]) ^ set(expected[0])}"
    columns_floats_last = sorted(
        expected[0],
        key=lambda name: any(isinstance(row[name], float) for row in expected),
    )
    actual_rows, expected_rows = (
        sorted(
            (
                [_normalize_value(row[name]) for name in columns_floats_last]
                for row in rows
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns_floats_last}\n   got {actual_row}\nwanted {expected_row}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1.5e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
