"""Corpus queries with production settings, each taking a Spark session and a data directory.

The directory contains the `documents`, `labels` and `embeddings` tables as `<table>.parquet`. Vocabularies are loaded
from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from pacelake.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    mixing,
    paragraph_dedup,
    simhash,
    token_files,
    toxicity,
)
from pacelake.llm.documents import sanitized_text
from pacelake.llm.token_counts import TokenCounter, with_token_counts
from pacelake.session import new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 0
CONTEXT_TOKENS = 1024
MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2
)
SIMHASH = simhash.SimHash(shingle_words=4, radius=4, seed=42)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report what was removed from each document."""
    return paragraph_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.with_scores(docs, train_toxicity(docs, data_dir))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's start offset, token count and checksum."""
    folder = new_work_folder(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"),
        folder,
        _vocabulary_path(TOKENIZER_FILE),
        END_ID,
    )
    tokens = token_files.read_tokens(spark, folder, packed=True)
    return tokens.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, duplicate group and keep flag at a cosine similarity threshold of 0.95."""
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and identify the one to keep in each group."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, using round-robin source weights 5, 2, 1 and a 150% corpus budget."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking within Hamming distance 4."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), SIMHASH
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    return encode_and_verify(read_table(spark, data_dir, "documents")).drop("token_ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the 1,024-token context window."""
    counter = TokenCounter.from_file(_vocabulary_path(TOKENIZER_FILE))
    return with_token_counts(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id",
        octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def train_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on `docs` using the labels in `data_dir`, excluding the one-third holdout set."""
    return toxicity.train(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """BPE-encode and decode each row, returning `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256`, `token_ids`."""
    vocabulary = bpe.Vocabulary.from_file(_vocabulary_path(RANKS_FILE))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _vocabulary_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)
