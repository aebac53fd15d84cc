"""Skew-resistant top-N, joins, aggregates and running totals that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from pacelake.functions.columns import alias_columns
from pacelake.session import materialize

# Maximum number of tasks that one group's rows can be distributed across in a join.
NUM_SALTS = 1024
# A salted join salts up to this many of the largest keys, so no other key holds more than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 64


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group in the given order.

    Spark applies a rank limit in every map task before the shuffle, so even the largest group shuffles only
    `n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def join_skewed(
    rows: DataFrame, per_key_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate over those keys.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle, which
    an aggregate on the join keys doesn't. An extra join key forces that shuffle. Spark still broadcasts the
    aggregate instead if it is small enough at runtime.
    """
    left_df, right_df = (
        df.withColumn("_key_hash", F.hash(*keys)) for df in (rows, per_key_df)
    )
    return left_df.join(right_df, [*keys, "_key_hash"], how).drop("_key_hash")


def join_salted(
    rows: DataFrame,
    per_key_df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a DataFrame with one row per key, salting hot keys. Reads `per_key_df` twice.

    `count_column` holds each key's row count in `rows`. Rows with hot keys are salted by `salt_by`, and only their
    matches in `per_key_df` are replicated. The broadcast holds a hash and a salt count for at most `MAX_HOT_KEYS` keys.
    """
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys).alias("_key_hash")
    skewed_keys_df = per_key_df.filter(col(count_column) > ROWS_PER_SALT).select(
        key_hash, count_column
    )
    hot_key_groups = (
        skewed_keys_df.orderBy(desc(count_column), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .groupBy("_key_hash")
    )
    salt_counts_df = broadcast(
        hot_key_groups.agg(
            least(ceil(F.max(count_column) / ROWS_PER_SALT), lit(max_salts)).alias(
                "_salts"
            )
        )
    )
    left_df, right_df = (
        df.select("*", key_hash).join(salt_counts_df, "_key_hash", "left")
        for df in (rows, per_key_df)
    )
    salt_count = coalesce("_salts", lit(1))
    left_df = left_df.withColumn("_salt", pmod(xxhash64(salt_by), salt_count)).drop(
        "_key_hash", "_salts"
    )
    right_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    ).drop("_key_hash", "_salts")
    return left_df.join(right_df, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: Column, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, as an unordered window would. Keys must not be null.

    Groups are aggregated map-side and joined back on a salt derived from `salt_by`. Aggregates are replicated only
    to the salts present in their group, so `salt_by` should be constant in small groups and vary in large ones.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(NUM_SALTS)))
    aggregated_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"), *alias_columns(aggregates)
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def bucket_position(position_column: str) -> Column:
    """Bucket row positions within a group into ranges of 4,096, for use as a `salt_by` expression."""
    return shiftright(position_column, 12)


def with_running_total(
    rows: DataFrame,
    output_column: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the running sum of a non-null `value` within each group. `order` must have no ties.

    Rows are range-partitioned evenly by key and order. Each partition is summed independently, and groups that
    span several partitions are then offset by their total from the preceding ones.
    """
    # Range boundaries are resampled on every evaluation, so materialize the result before reading it twice.
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(value).alias("_sum"))
        .select(
            *keys,
            "_range",
            F.sum("_sum").over(preceding_ranges_window).alias("_carried"),
        )
        .dropna(subset="_carried")
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
    return (
        partitioned_df.join(broadcast(offsets_df), [*keys, "_range"], "left")
        .withColumn(
            output_column, zeroifnull("_carried") + F.sum(value).over(running_window)
        )
        .drop("_range", "_carried")
    )
