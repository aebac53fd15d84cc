"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives all its documents the same fractional sampling rate. Independent Bernoulli sampling would miss
the target by an error that grows with the source size. Instead, documents are paired and their fractional word
allocations are randomly redistributed until one has an integer copy count, preserving both the pair's total and each
document's expected value. Each node of the reduction tree passes at most one fractional allocation to its parent, so
the source ends up within half a document of its target.
"""

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pacelake.llm.documents import (
    IDENTITY_TYPE,
    WHITESPACE_PATTERN,
    identity,
    select_documents,
    sanitized_text,
)
from pacelake.llm.steps import saved
from pacelake.llm.tasks import map_groups
from pacelake.operators.groups import join_salted, with_running_total

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

# Fractional word counts are fixed-point integers, so redistributing them introduces no rounding error.
_UNITS_PER_WORD = 1 << 32
_SHARE_TYPE = f"struct<identity: {IDENTITY_TYPE}, source_size: long, target: double, whole_copies: long>"
_NODE_SCHEMA = f"source string, nodes long, node long, size long, units long, draw long, share {_SHARE_TYPE}"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: `budget` times the total word count is split by weight, capping each source at `max_epochs`."""

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    fan_in: int = 1024

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 0 or self.fan_in < 2:
            raise ValueError(
                "budget and max_epochs must not be negative, and fan_in must be at least 2"
            )


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name, using `default` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        weight = try_element_at(weight_map.cast("map<string, double>"), col("source"))
        return sources.withColumn("weight", coalesce(weight, lit(default)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_running_total(
            sources, "place", lit(1), [], [asc_nulls_last("source")]
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        ).drop("place")

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan: `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` per row.

    Sizes are word counts, and `target` applies to the whole source. The plan is deterministic for a given input and
    config, regardless of row order or partitioning. Null is treated as its own source, and sources with a null or
    non-positive weight are not sampled. Null and empty texts have size 0, and their copy count is their source's
    sampling rate rounded down. Duplicate rows and null ids are handled like any other row. Other columns are ignored.
    Empty input gives empty output.
    """
    taken = (col("size") * col("copies")).alias("taken")
    return _build_plan(docs, config).select(
        "identity.doc_id", "size", "source_size", "target", taken, "copies", "source"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each document by its copy count from `plan_mix`, preserving its id and all other columns."""
    copy_counts = (
        _build_plan(docs, config)
        .groupBy("identity")
        .agg(F.sum("copies").alias("copies"))
    )
    return select_documents(docs, copy_counts, identity("source"))


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    is_fractional = (col("units") > 0) & (col("units") < col("size") * _UNITS_PER_WORD)
    parent_keys = {
        "nodes": ceil(col("nodes") / config.fan_in),
        "node": floor(col("node") / config.fan_in),
    }
    # Pair long documents first, so the fractional allocation left at the root tends to belong to a short one.
    sort_order = [desc("size"), "draw", "units"]
    pending = _assign_leaves(docs, config)
    rounded = []
    while not rounded or not pending.isEmpty():
        level = saved(
            map_groups(
                pending,
                ["source", "nodes", "node"],
                sort_order,
                _round_node,
                _NODE_SCHEMA,
            )
        )
        rounded.append(level.filter(~is_fractional))
        pending = level.filter(is_fractional).withColumns(parent_keys)
    copies = col("share.whole_copies") + (col("units") > 0).cast("long")
    return reduce(DataFrame.unionByName, rounded).select(
        "share.*", "size", "source", copies.alias("copies")
    )


def _assign_leaves(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's fractional allocation in `units` and hash the row to one of its source's `nodes` leaves."""
    n_words = (
        regexp_count(sanitized_text(), lit(WHITESPACE_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = saved(
        docs.select(
            identity("source").alias("identity"), col("source").cast("string"), n_words
        )
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = _with_targets(saved(config.weigh(totals)), config)
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    source_targets = sources.select("*", join_key).drop("source")
    rows = join_salted(
        doc_sizes.select("*", join_key),
        source_targets,
        ["key"],
        "documents",
        "identity",
    )

    rate = least(
        zeroifnull(try_divide("target", "source_size")), lit(float(config.max_epochs))
    )
    n_leaves = ceil(col("documents") / config.fan_in)
    doc_hash = xxhash64(lit(config.seed), "identity")
    return rows.select(
        "source",
        n_leaves.alias("nodes"),
        pmod(doc_hash, n_leaves).alias("node"),
        "size",
        (
            col("size") * F.round((rate - floor(rate)) * _UNITS_PER_WORD).cast("long")
        ).alias("units"),
        doc_hash.alias("draw"),
        struct(
            "identity", "source_size", "target", floor(rate).alias("whole_copies")
        ).alias("share"),
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count by water-filling, redistributing the excess of capped sources to the others."""
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(config.max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * config.budget - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _round_node(key: tuple, members: Iterator[tuple]) -> Iterator[tuple]:
    """Round a tree node's allocations, leaving at most one fractional. The root rounds that one to the nearest copy."""
    _, n_nodes, _ = key
    rng = carry = None
    for member in members:
        if rng is None:
            rng = random.Random(member[2] * 31 + n_nodes)
        pair = (
            _pivotal_round(carry, member, rng)
            if carry and _is_fractional(member)
            else (member, carry)
        )
        carry = None
        for member in filter(None, pair):
            if _is_fractional(member):
                carry = member
            else:
                yield *key, *member
    if carry:
        size, units, *rest = carry
        max_units = size * _UNITS_PER_WORD
        yield *key, size, (
            units if n_nodes > 1 else max_units * (2 * units >= max_units)
        ), *rest


def _is_fractional(member: tuple) -> bool:
    size, units, *_ = member
    return 0 < units < size * _UNITS_PER_WORD


def _pivotal_round(
    first: tuple, second: tuple, rng: random.Random
) -> tuple[tuple, tuple]:
    """Randomly move `first` to its lower or upper feasible bound, preserving its expected units and the pair total."""
    (size, units, *rest), (other_size, other_units, *other_rest) = first, second
    total = units + other_units
    lower = max(0, total - other_size * _UNITS_PER_WORD)
    upper = min(total, size * _UNITS_PER_WORD)
    units = upper if rng.randrange(lower, upper) < units else lower
    return (size, units, *rest), (other_size, total - units, *other_rest)
