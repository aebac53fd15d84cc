import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, spark_partition_id

from pacelake.operators.components import connected_components
from pacelake.operators.groups import (
    top_n_per_group,
    join_skewed,
    join_salted,
    with_group_aggregates,
    with_running_total,
)
from pacelake.operators.histogram import compute_histogram
from pacelake.operators.merge import (
    apply_patches,
    reduce_to_patches,
    get_versions_schema,
)
from pacelake.operators.series import fill_missing_days
from pacelake.schemas import to_ddl
from pacelake.session import create_local_df
from tests.comparing import assert_same_rows, values


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half the rows share one key."""
    rng = random.Random(1)
    rows = [
        (0 if rng.random() < 0.5 else rng.randrange(40), i, rng.randrange(-5, 20))
        for i in range(2000)
    ]
    return create_local_df(spark, rows, "key int, place int, amount int").repartition(5)


def test_top_n_per_group_limits_rows_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("place")], 3)
    positions_by_key = defaultdict(list)
    for key, pos in values(skewed, "key", "place"):
        positions_by_key[key].append(pos)
    assert values(top_df, "key", "place") == [
        (key, pos) for key, group in positions_by_key.items() for pos in group[-3:]
    ]
    assert (
        "row_number(), 3, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_to_aggregate_splits_hot_key(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000, numPartitions=8).withColumn(
        "key", greatest(lit(49_900), "id")
    )
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"], how)
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_matches_plain_join_and_distributes_hot_key(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    counts_df = skewed.groupBy("key").count().filter("key != 7")
    joined_df = join_salted(skewed, counts_df, ["key"], "count", "place", "left")
    assert_same_rows(joined_df, skewed.join(counts_df, "key", "left"))
    key_partitions = values(
        joined_df.select("key", spark_partition_id().alias("task"), "count"),
        "key",
        "task",
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 4


def test_group_aggregates_match_window_aggregates(skewed):
    actual_df = with_group_aggregates(
        skewed, ["key"], col("place"), most=F.max("amount"), size=count("*")
    )
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {"most": F.max("amount").over(window), "size": count("*").over(window)}
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_running_total_matches_window_sum(skewed, configure, ranges):
    configure(
        {
            "spark.sql.shuffle.partitions": ranges,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    totals_df = with_running_total(
        skewed, "so_far", col("amount"), ["key"], [desc("place")]
    )
    running_total = F.sum("amount").over(
        Window.partitionBy("key").orderBy(desc("place"))
    )
    assert_same_rows(totals_df, skewed.withColumn("so_far", running_total))


def test_fill_missing_days_fills_leading_interior_and_trailing_gaps(spark):
    start, end = date(2027, 1, 1), date(2027, 1, 4)
    rows = [
        (1, date(2027, 1, 2), 5),
        (1, end, 7),
        (2, None, 9),
        (3, None, 9),
        (3, start, 1),
    ]
    sparse_df = create_local_df(spark, rows, "key int, date_day date, amount int")
    filled_rows = values(
        fill_missing_days(sparse_df, ["key"], start, end, {"amount": 0}),
        "key",
        "date_day",
        "amount",
    )
    assert [amount for *_, amount in filled_rows] == [
        0,
        5,
        0,
        7,
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    ]
    assert fill_missing_days(sparse_df, ["key"], end, start, {"amount": 0}).isEmpty()


def test_histogram_includes_empty_bins(spark):
    df = create_local_df(
        spark, [(-0.5,), (4.0,), (5.9,), (2.0,), (None,)], "value double"
    )
    assert values(
        compute_histogram(df, "value", 2), "bin_start", "bin_end", "row_count", "share"
    ) == [
        (-2, 0, 1, 0.25),
        (0, 2, 0, 0.0),
        (2, 4, 1, 0.25),
        (4, 6, 2, 0.5),
    ]


@pytest.mark.parametrize("task_edges", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, task_edges):
    nodes = random.Random(2).sample(range(-5000, 5000), 300)
    chain = nodes[:150]
    star = nodes[150:260]
    pairs = nodes[260:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
        (9999, 9999),
    ]
    labels_df = connected_components(
        create_local_df(spark, edges * 2, "node long, neighbour long"), task_edges
    )
    members = defaultdict(set)
    for node, component in values(labels_df, "node", "component"):
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *zip(pairs[::2], pairs[1::2])])
    )


class TestPatches:
    STORED = [(key, f"stored {key}", key) for key in range(0, 30, 2)]

    @pytest.fixture
    def changes(self):
        rng = random.Random(3)
        return [
            (
                rng.randrange(25),
                seq,
                rng.choice([None, f"text {seq}"]),
                rng.choice([None, seq]),
                *update_flags,
            )
            for seq in range(80)
            for update_flags in [rng.choices([True, False], k=2)]
        ]

    @pytest.fixture
    def stored(self, spark):
        schema = {
            "key": "int",
            "text": "string",
            "number": "int",
        } | get_versions_schema(["text", "number"], "int")
        return create_local_df(
            spark, [(*row, None) for row in self.STORED], to_ddl(schema)
        )

    def patches(self, spark, changes):
        changes_df = create_local_df(
            spark,
            changes,
            "key int, turn int, text string, number int, a boolean, b boolean",
        )
        return reduce_to_patches(
            changes_df, ["key"], col("turn"), {"text": col("a"), "number": col("b")}
        )

    def replayed(self, changes):
        table = {key: [text, number] for key, text, number in self.STORED}
        for key, _, text, number, updates_text, updates_number in changes:
            row = table.setdefault(key, [None, None])
            table[key] = [
                text if updates_text else row[0],
                number if updates_number else row[1],
            ]
        return sorted((key, *row) for key, row in table.items())

    def test_single_merge_matches_sequential_replay(self, spark, stored, changes):
        patches = self.patches(spark, changes * 2)
        merged_df = apply_patches(stored, patches, ["key"])
        assert values(merged_df, "key", "text", "number") == self.replayed(changes)
        assert_same_rows(apply_patches(merged_df, patches, ["key"]), merged_df)

    def test_merges_are_order_independent(self, spark, stored, changes):
        shuffled_changes = random.Random(4).sample(changes * 2, 2 * len(changes))
        for batch_index in range(3):
            stored = apply_patches(
                stored, self.patches(spark, shuffled_changes[batch_index::3]), ["key"]
            )
        assert values(stored, "key", "text", "number") == self.replayed(changes)
