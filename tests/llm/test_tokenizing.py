import base64
import hashlib
import json
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from pacelake.llm import bpe, queries
from pacelake.llm.perfect_hash import PerfectHashTable
from pacelake.llm.token_counts import TokenCounter, with_token_counts
from pacelake.llm.words import SPLIT_PATTERN, split_words
from pacelake.session import create_local_df
from tests.builders import read_table_rows
from tests.comparing import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, tokenizer_path

FRAGMENTS = [
    *"ab Z'st.,1 \n\t\r\x1c\x85\xa0é€日😀",
    "  ",
    "'re",
    " ",
    "　",
    " ",
    "᠎",
    "<|endoftext|>",
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))


def load_tiktoken_encoding(name):
    lines = map(bytes.split, tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, make_text(1, 50_000), "ab" * 10_000]
        )
    )
    return [*rows, rows[4], (None, "no id")]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER_FILE)))


@given(st.lists(TEXTS))
@settings(max_examples=500, deadline=None)
def test_split_words_preserves_pre_tokens(texts):
    word_lists = split_words(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    pre_tokens = [
        [
            token
            for word in words
            for token in regex.findall(SPLIT_PATTERN, word.decode())
        ]
        for words in word_lists
    ]
    assert pre_tokens == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@given(st.sets(st.binary(max_size=4), max_size=200), st.binary(min_size=5))
def test_hash_is_minimal_and_perfect(keys, missing_key):
    entries = {key: i for i, key in enumerate(keys)}
    table = PerfectHashTable(entries)
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))
    assert {key: table.get(key) for key in keys} == entries
    assert table.get(missing_key) is None


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 300}
    )
    assert vocabulary.ids_of("xyz") == [300]
    assert vocabulary.ids_of("xyzaaa") == [*b"xyz", 256, *b"a"]


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_ids_and_round_trip(spark, odd_rows, name):
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(name))
    reference = load_tiktoken_encoding(name)
    result_df = bpe.decode(
        bpe.encode(documents(spark, odd_rows), vocabulary), vocabulary
    )
    rows = values(result_df, "text", "token_ids", "decoded")
    assert len(rows) == len(odd_rows)
    for text, ids, decoded in rows:
        assert (ids, decoded.decode()) == (
            reference.encode_ordinary(text or ""),
            text or "",
        )


def test_handles_invalid_token_ids_and_invalid_utf8(spark):
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    )
    token_lists = [None, [], [300, 0xC3], [-1], [299], [301], [97, None]]
    decoded_df = bpe.decode(
        create_local_df(
            spark, list(enumerate(token_lists)), "n int, token_ids array<int>"
        ),
        vocabulary,
    )
    assert values(decoded_df, "n", "decoded") == list(
        enumerate([None, b"", b"ab\xc3", None, None, None, None])
    )
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_df = spark.range(1).select(unhex(lit("61ff")).cast("string").alias("text"))
    assert values(
        bpe.encode(invalid_df, vocabulary).select("token_ids"), "token_ids"
    ) == [[*"a�".encode()]]


def test_edge_case_token_counts_match_reference_tokenizer(spark, odd_rows, tokenizer):
    counter = TokenCounter.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    rows = values(
        with_token_counts(documents(spark, odd_rows), counter), "text", "n_tokens"
    )
    assert len(rows) == len(odd_rows)
    assert rows == [
        (text, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for text, _ in rows
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(json.loads(tokenizer_path("word_bpe_49k.json").read_bytes()))


def test_queries_match_reference_tokenizers(spark, data_dir, tokenizer):
    texts = values(read_table_rows(data_dir, "documents"), "doc_id", "text")
    reference = load_tiktoken_encoding(queries.RANKS_FILE)
    encoded = [
        (doc_id, reference.encode_ordinary(text), text) for doc_id, text in texts
    ]
    assert values(
        queries.bpe_round_trip(spark, data_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    counts = map(
        len,
        tokenizer.encode_batch([text for _, text in texts], add_special_tokens=False),
    )
    assert values(
        queries.token_counts(spark, data_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ) == [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(texts, counts, strict=True)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_texts(spark, rows):
    docs = documents(spark, rows)
    counter = TokenCounter.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    assert values(queries.encode_and_verify(docs), "token_ids", "decoded_sha256") == [
        ([], sha256(""))
    ] * len(rows)
    assert values(with_token_counts(docs, counter), "n_tokens") == [0] * len(rows)
