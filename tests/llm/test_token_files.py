import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pacelake.llm import queries
from pacelake.llm.rans import CorruptDataError, FrequencyTable
from pacelake.llm.token_files import read_tokens, write_tokens
from pacelake.llm.token_shards import ShardReader, write_shard
from tests.builders import read_table_rows
from tests.comparing import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, tokenizer_path


def reference_token_stream(rows, tokenizer_name, eos_id):
    """Return the expected `(start, doc_id, token_ids)` for each row. The rows must already be sorted."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    token_lists = [[*encoding.ids, eos_id] for encoding in encodings]
    return list(
        zip(
            accumulate(map(len, token_lists), initial=0),
            (doc_id for doc_id, _ in rows),
            token_lists,
            strict=False,
        )
    )


def make_shard(token_lists, block_tokens):
    buffer = io.BytesIO()
    write_shard(
        buffer,
        [(doc_id, np.array(ids)) for doc_id, ids in enumerate(token_lists)],
        block_tokens,
    )
    return buffer.getvalue()


def read_token_lists(shard, start=0, stop=10**9):
    return [
        ids.tolist()
        for *_, ids in ShardReader(io.BytesIO(shard)).documents(start, stop)
    ]


@given(
    st.lists(st.lists(st.integers(0, 70_000), min_size=1), min_size=1),
    st.integers(1, 50),
)
@settings(deadline=None, max_examples=50)
def test_token_ids_round_trip(token_lists, block_tokens):
    assert read_token_lists(make_shard(token_lists, block_tokens)) == token_lists


@pytest.mark.parametrize("length", [1, 255, 256, 257, 200_001])
@pytest.mark.parametrize("exponent", [1.2, 30])
def test_blocks_round_trip_and_compress_close_to_entropy_bound(length, exponent):
    symbols = np.random.default_rng(length).zipf(exponent, length) % 50_000
    counts = np.bincount(symbols)
    table = FrequencyTable.fit(counts)
    block = table.encode(symbols)
    assert np.array_equal(
        FrequencyTable.from_bytes(table.to_bytes()).decode(block, length), symbols
    )
    assert (
        len(block)
        <= 1.02 * -np.log2(counts[symbols] / length).sum() / 8 + length / 32 + 8
    )


def test_corruption_is_detected_and_other_blocks_remain_readable():
    token_lists = [[i % 7, i % 5, 3] * 9 for i in range(6)]
    shard = make_shard(token_lists, block_tokens=54)
    # Simulate corruption with a truncation and a bit flip at every offset.
    for offset in range(len(shard)):
        for corrupted in (
            shard[:offset],
            shard[:offset] + bytes([shard[offset] ^ 16]) + shard[offset + 1 :],
        ):
            with pytest.raises(CorruptDataError):
                read_token_lists(corrupted)
    assert read_token_lists(shard[:-4] + b"oops", 27, 108) == token_lists[1:4]


def test_query_matches_reference_tokenizer(spark, data_dir):
    stream = reference_token_stream(
        values(read_table_rows(data_dir, "documents"), "doc_id", "text"),
        queries.TOKENIZER_FILE,
        0,
    )
    assert values(
        queries.token_file_index(spark, data_dir),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for start, doc_id, ids in stream
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_across_files_blocks_and_read_tasks(
    spark, configure, tmp_path, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_text(0, 20_000),
                *(make_text(seed, 30) for seed in range(100)),
            ],
            start=-5,
        )
    )
    rows += [rows[-1], (None, "no id")]
    output_dir = str(tmp_path / "100% tokens")
    expected = reference_token_stream(rows, name, 7)
    manifest = write_tokens(
        documents(spark, rows[::-1]),
        output_dir,
        tokenizer_path(name),
        7,
        1000,
        block_tokens=300,
    )
    assert manifest.count() > 16
    assert (
        values(
            read_tokens(spark, output_dir, task_tokens=4000),
            "start",
            "doc_id",
            "token_ids",
        )
        == expected
    )
    range_df = read_tokens(
        spark, output_dir, expected[20][0], expected[40][0] + 1, task_tokens=500
    )
    assert values(range_df, "start", "doc_id", "token_ids") == expected[20:41]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), output_dir, tokenizer_path(name), 7)


def test_empty_input(spark, tmp_path):
    assert write_tokens(
        documents(spark, []), str(tmp_path), tokenizer_path(queries.TOKENIZER_FILE), 0
    ).isEmpty()
    assert read_tokens(spark, str(tmp_path)).collect() == []
