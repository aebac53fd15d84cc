"""Cluster near duplicates by the connected components of their similarity graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from pacelake.llm.steps import saved
from pacelake.operators.components import connected_components
from pacelake.operators.groups import join_salted

LINK_SCHEMA = "node long, neighbour long"


class SpanningForest:
    """A task-local union-find structure that stores at most one edge per node while preserving connectivity."""

    def __init__(self):
        self.nodes = self.neighbours = np.empty(0, np.int64)

    def add(self, nodes: np.ndarray, neighbours: np.ndarray) -> None:
        if not len(nodes):
            return
        ids, edges = np.unique(
            np.concatenate([self.nodes, nodes, self.neighbours, neighbours]),
            return_inverse=True,
        )
        edges = edges.reshape(2, -1)
        parents = np.arange(len(ids))
        while edges.size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            edges = parents[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_non_root = ids != ids[parents]
        self.nodes, self.neighbours = ids[is_non_root], ids[parents[is_non_root]]


def with_canonical_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `keeper` column to `(node, first, ...)` rows: the minimum `first` in the node's connected component."""
    members = saved(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    components = members.groupBy("component").agg(
        F.min("first").alias("keeper"), count("*").alias("size")
    )
    canonical_ids = join_salted(
        members, components, ["component"], "size", "node"
    ).select("node", "keeper")
    return nodes.join(canonical_ids, "node", "left").withColumn(
        "keeper", coalesce("keeper", "first")
    )
