"""Read and write a corpus as a single stream of token ids stored in compressed binary files.

Texts are range-partitioned by id in one shuffle. Each task tokenizes its partition and writes size-bounded files (see
`token_shards`). The `manifest` Parquet table is written last and records each file's start offset in the stream.
Readers rely only on the manifest, so they never see an interrupted job's files, and the job can simply be rerun.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from pacelake import filesystem
from pacelake.llm.documents import identity, sanitized_text
from pacelake.llm.files import create_file, open_file
from pacelake.llm.steps import saved
from pacelake.llm.tasks import (
    BATCH_BYTES,
    chunk_by_weight,
    map_batches,
    broadcast_initializer,
)
from pacelake.llm.token_shards import ShardReader, write_shard
from pacelake.llm.tokenizer_files import batch_encoder
from pacelake.operators.groups import with_running_total

SHARD_TOKENS = 1 << 24
BLOCK_TOKENS = 1 << 20
READ_TOKENS = 1 << 23
MANIFEST_SCHEMA = (
    "file string, start long, n_tokens long, n_documents long, n_bytes long"
)

# Memory overhead of each buffered document, measured in tokens.
_TOKENS_PER_DOCUMENT = 64


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Write the token ids of each full text followed by `eos_id`, ordered by `doc_id`, and return the manifest.

    `tokenizer_file` can be any `tokenizer.json`; no special tokens are added. Null or empty text yields only `eos_id`.
    Duplicate rows are all written, null ids sort last, and rows with the same id are ordered by text hash. Other
    columns are ignored, and empty input produces an empty manifest. Raises `FileExistsError` if `folder` already
    contains a manifest.
    """
    spark = docs.sparkSession
    if filesystem.find_last_match(spark, f"{folder}/manifest/*.parquet"):
        raise FileExistsError(f"{folder} already holds token files")
    folder = filesystem.make_folder(spark, folder)
    get_encoder = broadcast_initializer(
        spark, partial(batch_encoder, Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        eos = np.array([eos_id], np.int32)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), get_encoder()(batch["text"]), strict=True
            ):
                yield doc_id, np.concatenate([ids.values.to_numpy(), eos])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shards = chunk_by_weight(
            tokenize(batches),
            lambda doc: len(doc[1]) + _TOKENS_PER_DOCUMENT,
            shard_tokens,
        )
        for shard_id, documents in enumerate(shards):
            filename = (
                f"tokens-{TaskContext.get().partitionId():08d}-{shard_id:06d}.rans"
            )
            with create_file(f"{folder}/{filename}") as file:
                write_shard(file, documents, block_tokens)
                n_bytes = file.tell()
            n_tokens = sum(len(ids) for _, ids in documents)
            yield {
                "file": [filename],
                "n_tokens": [n_tokens],
                "n_documents": [len(documents)],
                "n_bytes": [n_bytes],
            }
            documents.clear()

    # The sort order has no ties between distinct texts, so a retried task writes identical files.
    texts = docs.select(
        identity().alias("key"), sanitized_text().cast("binary").alias("text")
    ).select("key.*", "text")
    sort_keys = [asc_nulls_last("doc_id"), "variant"]
    ordered = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    files = saved(
        map_batches(
            ordered,
            write_partition,
            "file string, n_tokens long, n_documents long, n_bytes long",
        )
    )
    manifest = with_running_total(files, "end", col("n_tokens"), [], ["file"])
    start = (col("end") - col("n_tokens")).alias("start")
    manifest.select("file", start, "n_tokens", "n_documents", "n_bytes").write.parquet(
        f"{folder}/manifest", "append"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    stop: int | None = None,
    packed: bool = False,
    task_tokens: int = READ_TOKENS,
) -> DataFrame:
    """Read `doc_id`, `start` and `token_ids` for documents whose start offset in the stream is in `[start, stop)`.

    Token ids are returned as an array or, if `packed`, as the little-endian uint32 bytes that data loaders expect.
    Each task decodes and verifies about `task_tokens` ids, starting from the checkpoint of its first block.
    """
    folder = filesystem.qualify_path(spark, folder)
    begin = greatest(start - col("start"), lit(0))
    end = least(lit(stop).cast("long") - col("start"), col("n_tokens"))
    split_starts = explode(sequence(begin, end - 1, lit(task_tokens))).alias("first")
    splits = (
        read_manifest(spark, folder)
        .filter(begin < end)
        .select("file", "start", split_starts, end.alias("end"))
    )

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(f"{folder}/{split['file']}") as file:
                documents = ShardReader(file).documents(
                    split["first"], min(split["first"] + task_tokens, split["end"])
                )
                for doc_id, offset, ids in documents:
                    yield doc_id, split["start"] + offset, (
                        ids.tobytes() if packed else ids.view(np.int32)
                    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for documents in chunk_by_weight(
            read_documents(batches), lambda doc: len(doc[2]), BATCH_BYTES
        ):
            yield dict(
                zip(
                    ("doc_id", "start", "token_ids"),
                    zip(*documents, strict=True),
                    strict=True,
                )
            )

    partitioned = splits.repartition(max(splits.count(), 1))
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        partitioned, read_splits, f"doc_id long, start long, token_ids {ids_type}"
    )
