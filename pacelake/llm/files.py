"""Binary file I/O from Spark tasks, on any Arrow-supported filesystem: local, HDFS, S3, GCS or Azure."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader
from posixpath import split
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the `path` of each matching file, partitioned by file size, without reading file contents."""
    return spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    ).select("path")


def open_file(uri: str) -> BufferedReader:
    filesystem, path = _resolve(uri)
    return BufferedReader(filesystem.open_input_file(path), 1 << 20)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success.

    Retried or speculative tasks therefore replace the whole file, and failed tasks leave no partial output visible to
    readers.
    """
    filesystem, path = _resolve(uri)
    directory, filename = split(path)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, handling Hadoop's unescaped URIs and `s3a` scheme."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
