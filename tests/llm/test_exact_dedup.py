import hashlib
from pathlib import Path

import duckdb

from pacelake.llm import exact_dedup, queries
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text

REFERENCE_SQL = (
    Path(exact_dedup.__file__).parent / "sql" / "exact_duplicates.sql"
).read_text()


def run_reference_dedup(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(REFERENCE_SQL).to_arrow_table().to_pylist()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_dedup(queries.read_table(spark, data_dir, "documents"))
    assert any(row["group_size"] > 1 for row in expected)
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)


def test_texts_that_end_or_differ_at_radix_digit_boundaries(spark):
    long_text = make_text(1, 60_000)
    stems = [
        "x" * length + suffix
        for length in (0, 1, 3, 4, 5, 67, 68, 69)
        for suffix in ("", "y", "é", "è")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *stems,
        *(" ".join(stem) for stem in stems),
        long_text,
        long_text + " ",
        long_text + "!",
        *["crowd"] * 300,
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert_same_rows(
        exact_dedup.exact_duplicates(docs, first_digit_bytes=4),
        run_reference_dedup(docs),
    )


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    suffix = "z" * 100
    rows = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (None, "alone"),
        *[(2, "a" + suffix), (2, "b" + suffix)] * 2,
    ]
    docs = documents(spark, rows)
    result_df = exact_dedup.exact_duplicates(docs)
    assert values(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 1, 3, False),
        *[(1, 1, 3, True)] * 2,
        *[(2, 2, 2, True)] * 4,
    ]
    assert hashlib.sha256(b"alone").hexdigest() in values(result_df, "text_sha256")
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (1, "same"),
        (2, "a" + suffix),
        (2, "b" + suffix),
    ]


def test_empty_input(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).isEmpty()
