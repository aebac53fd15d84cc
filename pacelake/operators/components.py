"""Connected components of a graph, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pacelake.session import materialize, portable

# At or below this many edges (4 MB), union-find in a single task is faster than further contraction rounds.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, component)` labels for undirected `(node, neighbour)` edges with integer node ids.

    The component id is that of an arbitrary member; isolated nodes are omitted. Each round merges every node
    into its lowest-hash neighbour. This shrinks any graph, even a long chain, by a constant fraction on
    average, and needs only map-side aggregations and ordinary joins.
    """
    parent_dfs = []
    edges = materialize(_normalize_edges(edges))
    while edges.count() > task_edges:
        parent_df = materialize(_find_min_hash_neighbours(edges, seed=len(parent_dfs)))
        parent_dfs.append(parent_df)
        edges = materialize(
            _normalize_edges(
                _contract_edges(
                    _contract_edges(edges, "node", parent_df), "neighbour", parent_df
                )
            )
        )

    labels_df = materialize(
        edges.coalesce(1).mapInArrow(portable(_union_find), "node long, component long")
    )
    for parent_df in reversed(parent_dfs):
        expanded_df = parent_df.join(
            labels_df.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels_df = materialize(
            expanded_df.select(
                "node", coalesce("component", "parent").alias("component")
            )
        )
    return labels_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = ("node", "neighbour")
    non_loop_df = edges.filter(col("node") != col("neighbour"))
    return non_loop_df.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return `(node, parent)` rows, where the parent has the lowest hash among the node and its neighbours."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id"))
        for endpoint in ("node", "neighbour")
    ]
    candidates_df = edges.select(
        least(*ranked_endpoints).alias("offer"),
        explode(array("node", "neighbour")).alias("node"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("parent"))


def _contract_edges(edges: DataFrame, endpoint: str, parent_df: DataFrame) -> DataFrame:
    return (
        edges.join(parent_df.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("parent", endpoint)
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for node, neighbour in zip(
            batch["node"].to_pylist(), batch["neighbour"].to_pylist(), strict=True
        ):
            parents[find_root(node)] = find_root(neighbour)
    labels = {"node": list(parents), "component": [find_root(node) for node in parents]}
    yield pa.record_batch(
        labels, pa.schema({"node": pa.int64(), "component": pa.int64()})
    )
