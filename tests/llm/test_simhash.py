import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from pacelake.llm import queries, simhash
from pacelake.llm.bk_tree import BKForest
from pacelake.llm.links import SpanningForest, with_canonical_ids
from pacelake.session import create_local_df
from tests.builders import read_table_rows
from tests.comparing import values
from tests.llm.brute_force import reference_connected_components
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, words

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_near(one, other):
    return ((one ^ other) & ALL_BITS).bit_count() <= 4


def reference_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_connected_components(fingerprints, is_near)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )


def make_clustered_values(seed, count):
    """Generate chains of signed fingerprints with Hamming distances both within and beyond the match radius."""
    rng = random.Random(seed)
    fingerprints = [0, -1, -(2**63)]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(63), rng.choice([1, 3, 4, 4, 5, 6, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def test_query_matches_brute_force(spark, data_dir):
    expected = reference_groups(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )
    assert (
        values(
            queries.simhash_duplicates(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_handles_edge_case_texts_and_many_near_duplicates(spark):
    base = words(1, 400)
    variants = [
        " ".join([*base[:i], "Changed", *base[i + 1 :]]) for i in range(0, 400, 2)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "ONE",
                "a b c",
                "a b c d",
                make_text(2, 70_000),
                *variants,
                *["copy"] * 200,
            ]
        )
    )
    result_df = simhash.find_near_duplicates(documents(spark, rows))
    assert values(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == reference_groups(rows)


@pytest.mark.parametrize(
    ("broadcast_nodes", "join"), [(0, "SortMergeJoin"), (10**6, "BroadcastHashJoin")]
)
def test_finds_links_across_shards(spark, broadcast_nodes, join):
    fingerprints = make_clustered_values(3, 600)
    nodes = create_local_df(
        spark, [(fp, fp) for fp in fingerprints], "node long, first long"
    )
    links = simhash.link_fingerprints(
        nodes, simhash.SimHash(shard_size=7, broadcast_nodes=broadcast_nodes)
    )
    assert re.search(
        rf"{join} \[route#\d+L, shard",
        links._jdf.queryExecution().executedPlan().toString(),
    )
    expected = reference_connected_components({fp: fp for fp in fingerprints}, is_near)
    assert dict(values(with_canonical_ids(nodes, links), "node", "keeper")) == expected


@pytest.mark.parametrize("radius", [0, 1, 4, 64])
def test_bk_forest_radius_search_matches_brute_force(radius):
    fingerprints = np.array(make_clustered_values(radius, 300))
    tree_ids = np.arange(len(fingerprints)) % 3
    pairs = zip(
        *(
            side.tolist()
            for side in BKForest.build(fingerprints, tree_ids).search(
                fingerprints, tree_ids, radius
            )
        ),
        strict=True,
    )
    assert sorted(pairs) == sorted(
        (left, right)
        for tree_id in range(3)
        for left in fingerprints[tree_id::3].tolist()
        for right in fingerprints[tree_id::3].tolist()
        if 0 < ((left ^ right) & ALL_BITS).bit_count() <= radius
    )


@given(
    st.sampled_from([0, 10**6, 10**8, 10**11]), st.sets(st.integers(0, 63), max_size=4)
)
def test_near_duplicates_share_a_routing_key_at_every_corpus_size(
    corpus_size, flipped_bits
):
    flip_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & flip_mask == 0 for mask in simhash.compute_route_masks(corpus_size, 4)
    )


@given(st.lists(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)))))
def test_spanning_forest_preserves_connected_components(batches):
    forest = SpanningForest()
    links = {frozenset(link) for batch in batches for link in batch}
    for batch in batches:
        forest.add(*np.array(batch, np.int64).reshape(-1, 2).T)
    expected = reference_connected_components(
        {node: node for node in range(-9, 21)}, lambda *pair: frozenset(pair) in links
    )
    assert dict(zip(forest.nodes, forest.neighbours, strict=True)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  B"),
        (None, "a b"),
        (None, "c"),
        (5, "d"),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (5, "a b"),
        (5, "d"),
        (8, None),
    ]


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
