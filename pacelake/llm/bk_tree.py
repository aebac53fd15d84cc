"""BK-trees over 64-bit values under Hamming distance (Burkhard and Keller, 1973), built and searched breadth-first."""

from dataclasses import dataclass

import numpy as np

_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BKForest:
    """BK-trees numbered from 0, stored in two arrays with one entry per node. Node `i` is the root of tree `i`.

    A child's edge is encoded as `parent_index * 65 + distance_to_parent`. Edges are sorted, so a node's children
    within a distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, tree_ids: np.ndarray) -> "BKForest":
        """Insert each value into its tree. The first value per edge becomes a node; the rest go into its subtree."""
        levels = []
        edge_keys = tree_ids - tree_ids.max() - 1
        num_nodes = 0
        while len(values):
            edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            levels.append((values[first_idx], edges))
            distances = _hamming_distance(values, values[first_idx][inverse_idx])
            edge_keys = (num_nodes + inverse_idx) * _NUM_DISTANCES + distances
            values = values[distances > 0]
            edge_keys = edge_keys[distances > 0]
            num_nodes = num_nodes + len(edges)
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, neighbour) pairs within Hamming distance `radius` in each query's tree, as two arrays.

        Exact matches are excluded. By the triangle inequality, only edges within `radius` of the query's distance to a
        node can lead to a match.
        """
        matches = [(queries[:0], queries[:0])]
        nodes = tree_ids
        while len(nodes):
            distances = _hamming_distance(queries, self.values[nodes])
            is_match = (distances > 0) & (distances <= radius)
            matches.append((queries[is_match], self.values[nodes[is_match]]))
            start = self.edges.searchsorted(
                nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            end = self.edges.searchsorted(
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            )
            counts = end - start
            queries = queries.repeat(counts)
            nodes = (end - counts.cumsum()).repeat(counts) + np.arange(counts.sum())
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
