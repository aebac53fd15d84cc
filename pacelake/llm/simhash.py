"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

A single tree over all fingerprints would be too large for one task, and each search would visit a constant fraction
of it. Fingerprints are therefore first bucketed by route (Manku, Jain and Das Sarma, 2007): two fingerprints within
Hamming distance `radius` differ in at most `radius` bit blocks, so each combination of all but `radius` blocks, with
its value, defines a route. Routes are split into size-bounded shards with one tree each. When a route spans several
shards, its trees are broadcast for a cross-shard search, so no links are missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    size,
    transform,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from pacelake.llm.bk_tree import BKForest
from pacelake.llm.documents import identity, select_canonical_documents, sanitized_text
from pacelake.llm.links import LINK_SCHEMA, SpanningForest, with_canonical_ids
from pacelake.llm.steps import saved
from pacelake.llm.tasks import map_batches, with_batch_udf
from pacelake.operators.groups import join_salted

_SHINGLE_BATCH_SIZE = 1 << 16
_PROBE_BATCH_SIZE = 512
# Route masks use enough bits that only about this many unrelated fingerprints collide on each route.
_COLLISIONS_PER_ROUTE = 256
_TREE_TYPE = "struct<route: long, values: array<long>, edges: array<long>>"
_SHARD_SCHEMA = (
    f"node array<long>, neighbour array<long>, border_trees array<{_TREE_TYPE}>"
)


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. `shard_size` and `broadcast_nodes` affect performance only.

    `broadcast_nodes` is the broadcast threshold in tree nodes (16 bytes each); above it, the trees are shuffled.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    shard_size: int = 4096
    broadcast_nodes: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < 32:
            raise ValueError("shingle_words must be positive and radius from 0 to 31")

    def fingerprint(self, text: bytes) -> int:
        """Return the signed 64-bit SimHash of `text`: a bit is set if over half of the shingle hashes have it set."""
        words = text.lower().split()
        length = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, offset, None) for offset in range(length)), strict=False
            ),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
            votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(
                axis=0, dtype=np.int32
            ) - len(batch)
        return int.from_bytes(np.packbits(votes > 0), "big", signed=True)


def find_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` (the connected component's minimum id) and `kept` per row.

    ASCII letters are lowercased, and a text shorter than a shingle is treated as one shingle. Null, empty and blank
    texts have fingerprint zero and are matched normally. Duplicate rows get identical results, and a row with a null
    id is kept only if its group has no non-null ids. Texts are not truncated, other columns are ignored, and empty
    input produces empty output.
    """
    return _group_near_duplicates(docs, method).select(
        "identity.doc_id",
        lpad(lower(F.hex("node")), 16, "0").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        (col("identity") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Keep the canonical row of each group from `find_near_duplicates`, preserving all columns."""
    return select_canonical_documents(docs, _group_near_duplicates(docs, method))


def link_fingerprints(fingerprints: DataFrame, method: SimHash) -> DataFrame:
    """Return enough `(node, neighbour)` links to connect all distinct `node` values within the Hamming radius."""
    masks = lit(compute_route_masks(fingerprints.count(), method.radius)).cast(
        "array<long>"
    )
    routes = transform(masks, lambda mask: xxhash64(mask, mask.bitwiseAND(col("node"))))
    routed = fingerprints.select(explode(routes).alias("route"), "node")
    # Range partitioning balances partition sizes, spreading a skewed route across as many tasks as needed.
    ordered = routed.repartitionByRange("route", "node").sortWithinPartitions(
        "route", "node"
    )
    search_results = map_batches(
        ordered, partial(_search_shards, method), _SHARD_SCHEMA
    )
    shards = saved(search_results.withColumn("shard", monotonically_increasing_id()))
    local_links = shards.select(inline(arrays_zip("node", "neighbour")))
    return local_links.unionByName(
        _find_cross_shard_links(shards.select("shard", inline("border_trees")), method)
    )


def compute_route_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two values within Hamming distance `radius` match under at least one."""
    blocks = next(
        n
        for n in count(radius + 1)
        if n_fingerprints <= _COLLISIONS_PER_ROUTE << 64 * (n - radius) // n
    )
    masks = [
        sum(1 << bit for bit in range(block, 64, blocks)) for block in range(blocks)
    ]
    return (
        np.array(
            [sum(combo) for combo in combinations(masks, blocks - radius)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _group_near_duplicates(docs: DataFrame, method: SimHash) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(method.fingerprint, texts.to_pylist()), pa.int64())

    fingerprinted = with_batch_udf(
        docs, "node", "long", lambda: fingerprint_batch, sanitized_text().cast("binary")
    )
    doc_nodes = saved(fingerprinted.select(identity().alias("identity"), "node"))
    distinct_nodes = saved(
        doc_nodes.groupBy("node").agg(
            F.min("identity").alias("first"), F.count("*").alias("size")
        )
    )
    components = saved(
        with_canonical_ids(distinct_nodes, link_fingerprints(distinct_nodes, method))
    )
    return join_salted(doc_nodes, components, ["node"], "size", "identity")


def _search_shards(
    method: SimHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield each shard's local links and the trees for its first and last routes, which may span other shards."""
    for batch in batches:
        for start in range(0, len(batch), method.shard_size):
            shard = batch.slice(start, method.shard_size)
            values = shard["node"].to_numpy()
            routes, tree_ids = np.unique(shard["route"].to_numpy(), return_inverse=True)
            links = _search_forest(
                BKForest.build(values, tree_ids), values, tree_ids, method.radius
            )
            border_trees = []
            for tree_id in {0, len(routes) - 1}:
                members = values[tree_ids == tree_id]
                border_trees.append(
                    {
                        "route": routes[tree_id],
                        **vars(BKForest.build(members, np.zeros_like(members))),
                    }
                )
            yield {
                "node": [links.nodes],
                "neighbour": [links.neighbours],
                "border_trees": [border_trees],
            }


def _find_cross_shard_links(trees: DataFrame, method: SimHash) -> DataFrame:
    """Probe each tree with the fingerprints from later shards on the same route."""
    queries = trees.select(
        "route", col("shard").alias("later"), col("values").alias("probes")
    )
    pairs = (
        trees.select("route", "shard")
        .join(queries.drop("probes"), "route")
        .filter(col("shard") < col("later"))
    )
    target_trees = saved(trees.join(pairs, ["route", "shard"], "semi"))
    can_broadcast = (
        target_trees.agg(zeroifnull(F.sum(size("values")))).first()[0]
        <= method.broadcast_nodes
    )
    target_trees = target_trees.hint("broadcast" if can_broadcast else "merge")
    search_inputs = pairs.join(queries, ["route", "later"]).join(
        target_trees, ["route", "shard"]
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                values, edges, probes = (cell.values.to_numpy() for cell in row)
                links = _search_forest(
                    BKForest(values, edges),
                    probes,
                    np.zeros_like(probes),
                    method.radius,
                )
                yield {"node": links.nodes, "neighbour": links.neighbours}

    return map_batches(
        search_inputs.select("values", "edges", "probes"), search_trees, LINK_SCHEMA
    )


def _search_forest(
    forest: BKForest, probes: np.ndarray, tree_ids: np.ndarray, radius: int
) -> SpanningForest:
    links = SpanningForest()
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch_slice = slice(start, start + _PROBE_BATCH_SIZE)
        links.add(*forest.search(probes[batch_slice], tree_ids[batch_slice], radius))
    return links
