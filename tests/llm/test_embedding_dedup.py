import math

import numpy as np
import pytest

from pacelake.llm import queries
from pacelake.llm.embedding_dedup import (
    find_embedding_duplicates,
    compute_principal_axes,
)
from pacelake.session import create_local_df
from tests.builders import read_table_rows
from tests.comparing import values
from tests.llm.brute_force import reference_connected_components

COLUMNS = "vec_id", "n_links", "component_id", "kept"


def table(spark, rows, element_type="float"):
    schema = f"vec_id long, embedding array<{element_type}>, node int, size int"
    return create_local_df(spark, [(*row, 1, 2) for row in rows], schema)


def reference_groups(vectors, threshold):
    matrix = np.array(vectors, np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    groups = reference_connected_components(
        {row: row for row in range(len(matrix))}, lambda *pair: adjacency[pair]
    )
    return [
        (row, adjacency[row].sum() - 1, group, row == group)
        for row, group in groups.items()
    ]


def make_clustered_vectors(dimensions, count):
    """Generate vector chains with a dominant first axis and cosine similarities around 0.95, plus 100 duplicates."""
    rng = np.random.default_rng(dimensions)
    vectors = list(rng.normal(size=(40, dimensions)) * np.geomspace(8, 1, dimensions))
    while len(vectors) < count:
        parent = vectors[rng.integers(len(vectors))]
        noise = rng.normal(size=dimensions)
        step = rng.uniform(0.2, 0.45) * noise / np.linalg.norm(noise)
        vectors.append(rng.uniform(0.1, 9) * (parent / np.linalg.norm(parent) + step))
    return np.array(vectors + [vectors[50]] * 100, np.float32).tolist()


def test_query_matches_brute_force(spark, data_dir):
    vectors = [
        vector
        for _, vector in values(
            read_table_rows(data_dir, "embeddings"), "vec_id", "embedding"
        )
    ]
    assert values(
        queries.embedding_duplicates(spark, data_dir), *COLUMNS
    ) == reference_groups(vectors, 0.95)


@pytest.mark.parametrize(
    ("dimensions", "threshold", "tile_rows"),
    [(3, 0.999, 20), (64, 0.95, 60), (100, 0.95, 5000)],
)
def test_finds_all_links_across_slabs_tiles_and_blocks(
    spark, dimensions, threshold, tile_rows
):
    vectors = make_clustered_vectors(dimensions, 1200)
    result_df = find_embedding_duplicates(
        table(spark, list(enumerate(vectors))), threshold, tile_rows
    )
    expected = reference_groups(vectors, threshold)
    assert 40 < sum(is_kept for *_, is_kept in expected) < 1100
    assert values(result_df, *COLUMNS) == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
        *[(23, [0.0, 1.0])] * 2,
        (None, [0.0, 2.0]),
        (None, [-1.0, -1.0]),
        # This pair's cosine similarity is exactly at the threshold (19 / 20).
        (30, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (31, [19.0, 6.0, 1.0, 1.0, 1.0]),
    ]
    assert values(
        find_embedding_duplicates(table(spark, rows, "double")), *COLUMNS
    ) == [
        (None, 0, None, True),
        (None, 2, 23, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 2, 23, True)] * 2,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_axes_are_orthogonal_and_ordered_by_variance(spark):
    vectors = np.array(make_clustered_vectors(8, 300))
    axes = compute_principal_axes(
        table(spark, list(enumerate(vectors.tolist()))).repartition(3)
    )
    variances = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes).var(
        axis=0
    )
    assert np.allclose(axes.T @ axes, np.eye(8))
    assert (np.diff(variances) < 0).all()


def test_empty_input(spark):
    assert find_embedding_duplicates(table(spark, [])).isEmpty()
