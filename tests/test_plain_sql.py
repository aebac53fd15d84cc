"""Compare each query that has a SQL equivalent against its reference SQL."""

import pytest

from pacelake import plain_sql
from pacelake.ready_made import QUERIES
from tests.comparing import assert_same_rows, run_reference_sql

QUERIES_WITH_SQL = sorted(filter(plain_sql.has_statement, QUERIES))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_reference_sql(data_dir, name)
    assert expected
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
