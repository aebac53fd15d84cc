"""Parquet tables under one location, with atomic multi-table commits.

Overwriting Parquet in place corrupts the table if a job fails mid-write. Instead, each new version of a table, or of
some of its partitions, is written to a new folder and published to readers by a small manifest under `_commits/`.
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from pacelake import filesystem
from pacelake.operators.groups import join_skewed
from pacelake.partitioning import RangePartitioner
from pacelake.schemas import as_struct
from pacelake.session import cached, create_local_df, new_work_folder

_PARTITION_COLUMN = "range_start"
_NUM_WRITERS = 8
# Some file systems let a rename overwrite an existing file, so commits within a process are also serialized.
_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to a table that this job changed since opening the warehouse."""


class Warehouse:
    """A snapshot of the tables at `location` when it was opened, plus the changes made through this instance.

    Tables are named `layer.table`. Changes are invisible to other readers until `commit()`, so a job that fails
    before committing can safely be rerun.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        _, self._committed = self._latest_commit()
        self._tables = dict(self._committed)

    @classmethod
    def scratch(cls, spark: SparkSession, job_name: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, new_work_folder(spark, job_name))

    def reopen(self) -> "Warehouse":
        """Open a new snapshot of this location at its latest commit."""
        return Warehouse(self.spark, self.location)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        schema, df = self.schema(table), None
        for condition, folders in self.folders(table, partitions):
            scan = (
                self.spark.read.schema(schema)
                .parquet(*folders)
                .filter(condition)
                .selectExpr(*schema.names)
            )
            df = scan if df is None else df.union(scan)
        return create_local_df(self.spark, [], schema) if df is None else df

    def lookup(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with `keys_df` on all key columns, reading only the partitions for those keys."""
        existing = self.read(table, self._partitions_of(table, keys_df))
        return join_skewed(
            existing, keys_df.distinct(), keys_df.columns, "semi"
        ).selectExpr(*existing.columns)

    def folders(
        self, table: str, partitions: Collection[int] | None = None
    ) -> list[tuple[str, list[str]]]:
        """Return the (SQL predicate, folders) pairs to scan for the base version and the rewritten partitions."""
        entry, condition = self._entry(table), "true"
        rewritten = {
            int(start): folder for start, folder in entry["partitions"].items()
        }
        if partitions is not None:
            condition = self._ranges(table).among(set(partitions) - set(rewritten))
            rewritten = {start: rewritten.get(start) for start in partitions}
        elif rewritten:
            condition = f"NOT ({self._ranges(table).among(rewritten)})"
        rewritten_paths = [
            f"{self._home(table)}/{folder}/{_PARTITION_COLUMN}={start}"
            for start, folder in rewritten.items()
            if folder
        ]
        base_paths = (
            [entry["folder"]] if entry["folder"] and condition != "false" else []
        )
        return [
            scan
            for scan in ((condition, base_paths), ("true", rewritten_paths))
            if scan[1]
        ]

    def notes(self, table: str) -> dict:
        """Return a table's custom metadata, such as how far its input has been processed."""
        return self._tables.get(table, {}).get("notes", {})

    def annotate(self, table: str, **metadata: str | int | None) -> None:
        """Set custom metadata on a table, to be committed together with its data."""
        self._tables[table] = self._entry(table) | {
            "notes": self.notes(table) | metadata
        }

    def create(
        self,
        table: str,
        schema: StructType | str,
        partitioner: RangePartitioner,
        folder: str | None = None,
    ) -> None:
        """Create a table if it doesn't exist, either empty or backed by a Parquet folder that is never modified."""
        if table not in self:
            self._start(
                table,
                as_struct(schema),
                partitioner,
                folder and filesystem.qualify_path(self.spark, folder),
            )

    def replace(
        self, table: str, df: DataFrame, partitioner: RangePartitioner | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back from the written files. Merges require a `partitioner`."""
        df.write.parquet(folder := self.new_folder(table))
        self._start(table, df.schema, partitioner, folder)
        return self.read(table)

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: list[str],
        update: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Read only the partitions affected by `changes`, apply `update`, and rewrite them sorted by `keys`."""
        if not (affected_partitions := self._partitions_of(table, changes)):
            return
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in self.schema(table)
        ]
        merged = update(self.read(table, affected_partitions)).selectExpr(
            *cast_exprs, f"{self._ranges(table).start} AS {_PARTITION_COLUMN}"
        )
        # Let Spark size the files. With fewer partitions than cores, salt them so several tasks can write each one.
        needs_salting = (
            len(affected_partitions) < self.spark.sparkContext.defaultParallelism
        )
        salt = pmod(F.hash(keys[0]), lit(_NUM_WRITERS if needs_salting else 1))
        rebalanced = merged.withColumn("_writer", salt).hint(
            "rebalance", _PARTITION_COLUMN, "_writer"
        )
        folder = self.new_folder(table)
        rebalanced.drop("_writer").sortWithinPartitions(
            _PARTITION_COLUMN, *keys
        ).write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        written_names = filesystem.list_names(self.spark, folder)
        folder_name = folder.rpartition("/")[2]
        partition_folders = {
            str(start): (
                folder_name if f"{_PARTITION_COLUMN}={start}" in written_names else None
            )
            for start in affected_partitions
        }
        self._tables[table] = self._entry(table) | {
            "partitions": self._entry(table)["partitions"] | partition_folders
        }

    def upsert(self, table: str, df: DataFrame, keys: list[str]) -> None:
        """Insert the rows of `df`, fully replacing any existing rows with the same keys."""
        with cached(df):
            self.replace_groups(table, df.select(*keys), df)

    def insert_missing(self, table: str, df: DataFrame, keys: list[str]) -> None:
        """Insert the rows whose keys are not already in the table."""
        with cached(df):
            self.merge(
                table,
                df,
                keys,
                lambda existing: _union_rows(existing, df.join(existing, keys, "anti")),
            )

    def replace_groups(self, table: str, groups: DataFrame, df: DataFrame) -> None:
        """Replace all existing rows that match `groups` with `df`. A group may end up empty."""
        keys = groups.columns
        self.merge(
            table,
            groups,
            keys,
            lambda existing: _union_rows(existing.join(groups, keys, "anti"), df),
        )

    def new_folder(self, table: str) -> str:
        """Return a unique path for a new version under the table's directory."""
        return f"{self._home(table)}/{uuid.uuid4().hex}"

    def commit(self) -> None:
        """Publish all changes atomically. Concurrent jobs can commit one at a time if they write different tables."""
        changed = {
            name: entry
            for name, entry in self._tables.items()
            if entry != self._committed.get(name)
        }
        if not changed:
            return
        with _COMMIT_LOCK:
            version, latest = self._latest_commit()
            has_conflict = any(
                latest.get(name) != self._committed.get(name) for name in changed
            )
            manifest_json = json.dumps(latest | changed)
            if has_conflict or not filesystem.write_text_atomically(
                self.spark, self._commit_path(version + 1), manifest_json
            ):
                raise ConcurrentWriteError(
                    f"Another job committed while this one changed {', '.join(changed)}"
                )
        self._committed, self._tables = json.loads(manifest_json), json.loads(
            manifest_json
        )

    def _latest_commit(self) -> tuple[int, dict]:
        version = filesystem.count_sequential_files(self.spark, self._commit_path)
        return version, (
            json.loads(filesystem.read_text(self.spark, self._commit_path(version)))
            if version
            else {}
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"

    def _home(self, table: str) -> str:
        return f"{self.location}/{table.replace('.', '/')}"

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"No table {table} in {self.location}")
        return self._tables[table]

    def _start(
        self,
        table: str,
        schema: StructType,
        partitioner: RangePartitioner | None,
        folder: str | None,
    ) -> None:
        definition = {"schema": schema.toNullable().jsonValue(), "ranges": partitioner}
        self._tables[table] = definition | {"folder": folder, "partitions": {}}

    def _ranges(self, table: str) -> RangePartitioner:
        return RangePartitioner(*self._entry(table)["ranges"])

    def _partitions_of(self, table: str, df: DataFrame) -> list[int]:
        return [
            start
            for (start,) in df.selectExpr(self._ranges(table).start)
            .distinct()
            .collect()
        ]


def _union_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.unionByName(incoming, allowMissingColumns=True)
