"""Utilities for small files on any file system Spark is configured for: local, HDFS or an object store."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file readers report it."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> set[str]:
    fs, hadoop_path = resolve(spark, directory)
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def count_sequential_files(spark: SparkSession, path_fn: Callable[[int], str]) -> int:
    """Count files numbered consecutively from 1. Uses binary search because there may be very many."""
    upper = 1
    while exists(spark, path_fn(upper)):
        upper *= 2
    return (
        bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda number: not exists(spark, path_fn(number)),
        )
        - 1
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file atomically by renaming a temporary file. Return False if the path already exists."""
    fs, target_path = resolve(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    return not fs.exists(target_path) and fs.rename(temp_path, target_path)
