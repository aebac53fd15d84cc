import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from pacelake.llm import mixing, queries
from tests.builders import read_table_rows
from tests.comparing import records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def reference_targets(sizes):
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_matches_mixing_targets(plan, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    for row in plan:
        by_source[row["source"]].append(row)
    assert Counter(row["doc_id"] for row in plan) == Counter(row[0] for row in rows)
    for source, target in reference_targets(sizes).items():
        source_rows, sampling_rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"]
            and abs(row["copies"] - sampling_rate) < 1
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 0.01
        )


def test_query_meets_all_source_targets(spark, data_dir):
    rows = values(read_table_rows(data_dir, "documents"), "doc_id", "text", "source")
    assert_matches_mixing_targets(records(queries.source_mix(spark, data_dir)), rows)


def test_plan_is_order_independent_with_deep_tree_and_edge_case_rows(spark):
    rng = random.Random(1)
    sources = ["web"] * 9 + ["", "Z", "a", "é", "￿", "😀", None]
    rows = [
        (doc_id, "w " * rng.randrange(60), rng.choice(sources)) for doc_id in range(900)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [rows[0]] * 80
    rows += [(-1, None, "wordless"), (-2, "w " * 9000, "Z")]
    config = replace(queries.MIX_CONFIG, fan_in=8)
    plan = records(mixing.plan_mix(documents(spark, rows), config))
    assert_matches_mixing_targets(plan, rows)

    docs = documents(spark, rows[::-1]).repartition(5)
    mixed_df = mixing.mix_documents(docs, config)
    assert mixed_df.dtypes == docs.dtypes
    assert values(mixed_df, "doc_id") == values(
        (row for row in plan for _ in range(row["copies"])), "doc_id"
    )


def test_sampling_is_not_biased_by_document_length(spark):
    rows = [
        (doc_id, "w " * (1, 10, 100)[doc_id % 3], "web" if doc_id < 9000 else "spam")
        for doc_id in range(9900)
    ]
    config = mixing.MixConfig(
        mixing.weights_by_name({"web": 1}), budget=0.3 / 1.1, fan_in=32
    )
    plan = mixing.plan_mix(documents(spark, rows), config)
    sampling_rates = values(
        plan.groupBy("source", "size").avg("copies"), "source", "avg(copies)"
    )
    assert (
        sampling_rates
        == [("spam", 0)] * 3 + [("web", pytest.approx(0.3, abs=0.03))] * 3
    )


def test_empty_input(spark):
    assert mixing.plan_mix(documents(spark, []), queries.MIX_CONFIG).isEmpty()
