"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each iteration splits the unresolved groups on the next bytes of their text. A group
is resolved once it has a single document or no bytes left to compare, so equality never depends on a hash. The digit
width grows each iteration, so the iteration count is logarithmic in the length of the longest duplicated text.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    substr,
    substring,
    when,
)

from pacelake.llm.documents import (
    SPACE,
    identity,
    select_canonical_documents,
    sanitized_text,
)
from pacelake.llm.steps import saved
from pacelake.operators.groups import join_salted

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16


def exact_duplicates(
    docs: DataFrame, first_digit_bytes: int = FIRST_DIGIT_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are compared and hashed with ASCII whitespace removed, so null, empty and blank texts form one group. Each
    group keeps its longest text, breaking ties by smallest id with nulls last. Duplicate rows are counted individually
    and get the same result. Texts are never truncated. Other columns are ignored. Empty input gives empty output.
    """
    return _group_identical_texts(docs, first_digit_bytes).select(
        "identity.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("identity") == col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the canonical row of each `exact_duplicates` group, preserving all columns."""
    return select_canonical_documents(
        docs, _group_identical_texts(docs, FIRST_DIGIT_BYTES)
    )


def _group_identical_texts(docs: DataFrame, digit_bytes: int) -> DataFrame:
    rank = struct(
        (-length(sanitized_text())).alias("shortness"), identity().alias("identity")
    )
    rows = docs.select(
        rank.alias("rank"),
        regexp_replace(sanitized_text(), SPACE, "").cast("binary").alias("rest"),
    )
    rows = rows.withColumns({"best": lit(0), "text_sha256": sha2("rest", 256)})
    resolved = []
    while not resolved or not rows.isEmpty():
        refined = _refine_groups(rows, digit_bytes)
        resolved.append(refined.filter(isnull("rest")))
        rows = refined.dropna(subset="rest")
        digit_bytes = min(digit_bytes * DIGIT_GROWTH, 1 << 30)
    return reduce(DataFrame.unionByName, resolved).select(
        "rank.identity",
        col("best.identity").alias("keeper"),
        "group_size",
        "text_sha256",
    )


def _refine_groups(rows: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each group, keyed by its `best` rank, on the next digit. Set `rest` to null for resolved groups."""
    rows = rows.select(
        "rank",
        "text_sha256",
        col("best").alias("group"),
        substring("rest", 1, digit_bytes).alias("digit"),
        substr("rest", lit(digit_bytes + 1)).alias("rest"),
    )
    groups = rows.groupBy("group", "digit").agg(
        F.min("rank").alias("best"),
        count("*").alias("group_size"),
        ((count("*") > 1) & (F.max(length("rest")) > 0)).alias("is_open"),
    )
    members = join_salted(rows, saved(groups), ["group", "digit"], "group_size", "rank")
    suffix = when(col("is_open"), col("rest")).alias("rest")
    return saved(members.select("rank", "text_sha256", "best", "group_size", suffix))
