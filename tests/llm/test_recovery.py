"""Test that operator results are recoverable after executor loss."""

import pytest

from pacelake.llm import queries
from tests.builders import simulate_executor_loss
from tests.comparing import values


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.exact_duplicates,
        queries.simhash_duplicates,
        queries.source_mix,
    ],
)
def test_results_survive_executor_loss(spark, data_root, query):
    result_df = query(spark, str(data_root / "sf0.001")).drop("removed_spans")
    expected = values(result_df, *result_df.columns)
    simulate_executor_loss(spark)
    assert values(result_df, *result_df.columns) == expected
