"""Conventions shared by all operators for document tables, which have at least the columns `doc_id` and `text`.

Ids should be unique and non-null, but this is not required. Rows with the same id and text are duplicates of one
document, rows that only share an id are distinct documents, and null ids sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from pacelake.operators.groups import top_n_per_group

# Words are delimited by ASCII whitespace, matching `bytes.split`.
SPACE = r"[\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return make_valid_utf8(coalesce("text", lit("")))


def identity(*extra_cols: str) -> Column:
    """Build a non-null key that sorts documents by id and uses a content hash to distinguish those sharing an id."""
    content_hash = xxhash64("text", *extra_cols).alias("variant")
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").cast("long").alias("doc_id"),
        content_hash,
    )


IDENTITY_TYPE = "struct<lacks_id: boolean, doc_id: long, variant: long>"


def select_documents(
    docs_df: DataFrame, selection_df: DataFrame, key: Column
) -> DataFrame:
    """Return `copies` rows for each document in `selection_df`, which has one `(identity, copies)` row per `key` value.

    Rows with the same key are deduplicated first, keeping the one whose non-text columns sort first as JSON.
    """
    keyed_df = docs_df.select(key.alias("identity"), struct("*").alias("row"))
    deduplicated_df = top_n_per_group(
        keyed_df, ["identity"], [to_json(col("row").dropFields("text"))]
    )
    matched_df = deduplicated_df.join(selection_df, "identity")
    return matched_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def select_canonical_documents(
    docs_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return one row for each document whose identity key appears in the `keeper` column of `decisions_df`."""
    selection_df = decisions_df.select(
        col("keeper").alias("identity"), lit(1).alias("copies")
    ).distinct()
    return select_documents(docs_df, selection_df, identity())
