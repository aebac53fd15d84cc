"""Exact near-duplicate detection for embeddings, using a tiled similarity join with PCA-based pruning.

After projection onto the principal axes, most of the variance of the unit vectors is in the leading dimensions. Their
partial dot product plus the product of the suffix norms is an upper bound on cosine similarity, so most pairs are
pruned after a few dimensions. Tiles too far apart on the first axis are never compared. No matches are missed, but the
cost is quadratic in the number of distinct vectors that the first axis doesn't separate.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    zeroifnull,
)

from pacelake.llm.links import SpanningForest, with_canonical_ids
from pacelake.llm.steps import saved
from pacelake.llm.tasks import map_batches, with_batch_udf
from pacelake.operators.groups import join_salted

TILE_ROWS = 8192
# Fit PCA on at most this many leading dimensions, capping its matrix at 8 MB. The rest count towards the suffix norm.
_MAX_AXES = 1024
_PREFILTER_DIMENSIONS = 16
# Sized so that the matrix product of two blocks fits in the CPU cache.
_BLOCK_ROWS = 384
# Floating-point tolerance for the bounds, so that a pair exactly at the threshold is never pruned.
_TOLERANCE = 1e-6


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each `(vec_id, embedding)` row.

    Two rows are linked if their cosine similarity, in double precision, is at least `threshold`. `component_id` is the
    minimum id in the connected component. Vectors that are null, empty or zero, or contain a null or non-finite value,
    are never linked, and only vectors of the same dimension are compared. Duplicate rows link to each other, and a null
    id is kept only if all ids in its component are null. Other columns are ignored. Empty input gives empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_valid = _is_valid_vector(col("embedding"))
    deduped = (
        rows.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), count("*").alias("size"))
    )
    vectors = saved(deduped.withColumn("node", monotonically_increasing_id()))

    matches = saved(_compare_tile_pairs(vectors, threshold, tile_rows))
    degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    groups = saved(
        with_canonical_ids(vectors, matches.select("node", "neighbour")).join(
            degrees, "node", "left"
        )
    )
    valid = join_salted(
        rows.filter(is_valid), groups, ["embedding"], "size", "vec_id"
    ).select(
        "vec_id",
        (zeroifnull("partners") + col("size") - 1).alias("n_links"),
        col("keeper").alias("component_id"),
    )
    invalid = rows.filter(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    return valid.unionByName(invalid).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns of an orthogonal matrix, by descending variance."""
    n_dims = min(vectors.agg(F.max(size("embedding"))).first()[0] or 1, _MAX_AXES)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # Prepend a 1 to each vector so that one matrix accumulates the count, the sums and the sums of products.
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            for _, matrix in _group_by_dimension(batch["embedding"]):
                padded = np.insert(_l2_normalize(matrix)[:, :n_dims], 0, 1, axis=1)
                moments[: padded.shape[1], : padded.shape[1]] += padded.T @ padded
        if moments[0, 0]:
            yield {"row": np.arange(n_dims + 1), "sums": list(moments)}

    def merge_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            batch["sums"].flatten().to_numpy().reshape(-1, n_dims + 1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "sums": [sums]})

    schema = "row long, sums array<double>"
    total = (
        map_batches(vectors.select("embedding"), sum_moments, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
    )
    moments = np.array(total.toArrow().sort_by("row")["sums"].to_pylist() or np.eye(2))
    mean = moments[0, 1:] / moments[0, 0]
    return (
        np.linalg.eigh(moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean))
        .eigenvectors[:, ::-1]
        .copy()
    )


class Block:
    """A block of same-dimension vectors, with their PCA coordinates split into progressively wider pruning stages."""

    def __init__(self, rows: np.ndarray, matrix: np.ndarray, axes: np.ndarray):
        self.rows = rows
        self.matrix = matrix
        self.norms = np.linalg.norm(matrix, axis=1)
        splits = [
            _PREFILTER_DIMENSIONS << i
            for i in range(((len(axes) - 1) // _PREFILTER_DIMENSIONS).bit_length())
        ]
        self.stages = [
            np.ascontiguousarray(stage)
            for stage in np.hsplit(_rotate(matrix, axes), splits)
        ]
        squared_prefix_norms = np.cumsum(
            [np.square(stage).sum(axis=1) for stage in self.stages], axis=0
        )
        self.suffix_norms = np.sqrt(np.maximum(1 - squared_prefix_norms, 0))

    def matches(
        self, other: "Block", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of pairs that meet the threshold, pruning vectors as soon as they cannot match."""
        left_idx = np.arange(len(self.rows))
        right_idx = np.arange(len(other.rows))
        dot_products = 0
        for stage in range(len(self.stages)):
            dot_products = (
                dot_products
                + self.stages[stage][left_idx] @ other.stages[stage][right_idx].T
            )
            upper_bounds = np.outer(
                self.suffix_norms[stage, left_idx], other.suffix_norms[stage, right_idx]
            )
            upper_bounds += dot_products
            is_candidate = upper_bounds >= threshold - _TOLERANCE
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left_idx = left_idx[left_mask]
            right_idx = right_idx[right_mask]
            dot_products = dot_products[left_mask][:, right_mask]
            if not len(left_idx):
                break
        cosines = (
            self.matrix[left_idx]
            @ other.matrix[right_idx].T
            / np.outer(self.norms[left_idx], other.norms[right_idx])
        )
        left, right = np.nonzero(cosines >= threshold)
        return self.rows[left_idx[left]], other.rows[right_idx[right]]


def _is_valid_vector(vector: Column) -> Column:
    min_value = array_min(vector)
    max_value = array_max(vector)
    # Spark sorts NaN above infinity.
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists(vector, isnull)
    )
    return coalesce(is_finite & ((min_value != 0) | (max_value != 0)), lit(False))


def _compare_tile_pairs(
    vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compare the vectors in each tile pair and return one row per tile pair and matched `node`.

    `partners` is the node's match count, including duplicate rows, and `neighbour` is a node in the same component.
    """
    axes = compute_principal_axes(vectors)

    def compare_tiles(key: tuple, table: pa.Table) -> pa.Table:
        low, high = (tile.as_py() for tile in key)
        nodes, sizes, tiles = (
            table[name].to_numpy() for name in ("node", "size", "tile")
        )
        degrees = np.zeros_like(nodes)
        neighbours = nodes.copy()
        forest = SpanningForest()
        for rows, matrix in _group_by_dimension(table["embedding"].combine_chunks()):
            tile_blocks = (
                _blocks(rows[tiles[rows] == tile], matrix[tiles[rows] == tile], axes)
                for tile in (low, high)
            )
            for left_block, right_block in product(*tile_blocks):
                if low < high or left_block.rows[0] <= right_block.rows[0]:
                    left, right = left_block.matches(right_block, threshold)
                    is_unique_pair = (left < right) | (low < high)
                    left = left[is_unique_pair]
                    right = right[is_unique_pair]
                    np.add.at(degrees, left, sizes[right])
                    np.add.at(degrees, right, sizes[left])
                    forest.add(left, right)
        neighbours[forest.nodes] = nodes[forest.neighbours]
        return pa.table(
            {"node": nodes, "partners": degrees, "neighbour": neighbours}
        ).filter(degrees > 0)

    tile_pairs = _replicate_to_tile_pairs(vectors, axes, threshold, tile_rows).groupBy(
        "low", "high"
    )
    return tile_pairs.applyInArrow(
        compare_tiles, "node long, partners long, neighbour long"
    )


def _replicate_to_tile_pairs(
    vectors: DataFrame, axes: np.ndarray, threshold: float, tile_rows: int
) -> DataFrame:
    """Replicate each vector to every tile pair `(low, high)` that includes its `tile`.

    The first axis is range-partitioned into at most a thousand slabs, each as wide as the maximum distance between
    matching vectors. Each slab is hash-partitioned into tiles according to its row count, which handles skew. A tile is
    paired with the tiles in its own slab and the two adjacent slabs.
    """
    slab_width = math.sqrt(2 - 2 * threshold + 4 * _TOLERANCE)

    def assign_slabs(embeddings: pa.Array) -> pa.Array:
        slabs = np.empty(len(embeddings), np.int32)
        for rows, matrix in _group_by_dimension(embeddings):
            slabs[rows] = (
                1 + (_rotate(matrix, axes[:, :1])[:, 0].clip(-1, 1) + 1) // slab_width
            )
        return pa.array(slabs)

    binned = saved(
        with_batch_udf(vectors, "slab", "int", lambda: assign_slabs, col("embedding"))
    )
    row_counts = dict(binned.groupBy("slab").count().collect())
    tile_counts = (
        math.ceil(row_counts.get(slab, 0) / tile_rows)
        for slab in range(max(row_counts, default=0) + 2)
    )
    tile_offsets = lit(list(accumulate(tile_counts, initial=0)))
    slab = col("slab")
    tile = tile_offsets[slab] + pmod(
        F.hash("node"), tile_offsets[slab + 1] - tile_offsets[slab]
    )
    other_tile = explode(sequence(tile_offsets[slab - 1], tile_offsets[slab + 2] - 1))
    paired = binned.select(
        "node", "size", "embedding", tile.alias("tile"), other_tile.alias("other")
    )
    return paired.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    ).drop("other")


def _blocks(rows: np.ndarray, matrix: np.ndarray, axes: np.ndarray) -> list[Block]:
    row_slices = (
        slice(start, start + _BLOCK_ROWS) for start in range(0, len(rows), _BLOCK_ROWS)
    )
    return [Block(rows[row_slice], matrix[row_slice], axes) for row_slice in row_slices]


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix for each embedding dimension, scaling rows by powers of two to avoid overflow."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            embeddings.take(rows)
            .flatten()
            .to_numpy()
            .reshape(-1, length)
            .astype(np.float64)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return _l2_normalize(matrix)[:, : len(axes)] @ axes[: matrix.shape[1]]
