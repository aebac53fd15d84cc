"""Shared helpers for reading and decoding the files in account archives.

Each format's decoder takes a table of whole files and returns one row per file: its metadata columns, a
`records` array, and a `problem` that is null if decoding succeeded. A corrupt file never fails the job.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, substr, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pacelake import filesystem
from pacelake.session import portable

FILE_COLUMNS = ["file_id", "athlete_id", "uploaded_at", "file_name"]
# Records use far more memory as Python objects than in their files, so flush them once this many are buffered.
_RECORDS_PER_CHUNK = 10_000


def read_folder(
    spark: SparkSession, folder: str, extension: str, athlete_id: int | None = None
) -> DataFrame:
    """Recursively read the files with the given extension, using the schema of an uploaded files table.

    `file_name` is the path relative to `folder`, which is how an archive's activity list references its tracks.
    """
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*.{extension_glob}",
        recursiveFileLookup=True,
    )
    prefix = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    return files.select(
        xxhash64("path").alias("file_id"),
        lit(athlete_id).cast("bigint").alias("athlete_id"),
        col("modificationTime").alias("uploaded_at"),
        substr("path", lit(len(prefix) + 1)).alias("file_name"),
        "content",
    )


def decode_files(
    files: DataFrame, decode: Callable[..., list[tuple]], record_schema: str
) -> DataFrame:
    """Decode each file's `content` without a shuffle. A ValueError raised by `decode` is recorded in `problem`."""
    records_type = ArrayType(StructType.fromDDL(record_schema))
    arrow_type = to_arrow_type(records_type)
    decode = portable(decode)

    def try_decode(content: str | bytes | None) -> tuple[list[tuple], str | None]:
        try:
            return (decode(content), None) if content else ([], "empty")
        except ValueError as error:
            return [], str(error)

    def decode_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        records, errors, record_count = [], [], 0
        for content in batch["content"]:
            file_records, error = try_decode(content.as_py())
            records.append(file_records)
            errors.append(error)
            record_count += len(file_records)
            if record_count >= _RECORDS_PER_CHUNK:
                break
        chunk = (
            batch[: len(records)]
            .drop_columns("content")
            .append_column("records", pa.array(records, arrow_type))
        )
        return chunk.append_column("problem", pa.array(errors, pa.string()))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            while offset < len(batch):
                chunk = decode_chunk(batch[offset:])
                offset += len(chunk)
                yield chunk

    result_fields = [
        StructField("records", records_type),
        StructField("problem", StringType()),
    ]
    return files.mapInArrow(
        decode_batches, StructType([*files.drop("content").schema, *result_fields])
    )


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the error in `problem`."""
    return decoded.where(col("problem").isNotNull()).select(*FILE_COLUMNS, "problem")


def explode_records(decoded: DataFrame, index_col: str) -> DataFrame:
    """Explode each file into one row per `record`, with its 1-based position in `index_col`."""
    file_cols = [name for name in decoded.columns if name not in ("records", "problem")]
    exploded = decoded.select(
        *file_cols, posexplode("records").alias(index_col, "record")
    )
    return exploded.withColumn(index_col, col(index_col) + 1)
