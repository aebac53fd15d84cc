"""Read tables from the input folder, where each is a Parquet file or folder named `<table>.parquet`."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pacelake import filesystem
from pacelake.schemas import TABLE_SCHEMAS, to_ddl
from pacelake.session import T, configured

# Columns that hold whole documents, which take far longer to decode than to read.
DOCUMENT_COLUMNS = {"body", "content"}
# Compressed sizes: the minimum document data that justifies a task, and a typical Parquet row group.
_TASK_BYTES = 256 << 10
_ROW_GROUP_BYTES = 128 << 20
# Maximum micro-batch input per core, used unless `files_per_batch` is set.
_BATCH_BYTES_PER_CORE = 512 << 20
# Default scan batches (4,096 rows) exhaust the heap, and a Python worker buffers several default 64 MB Arrow batches.
_DOCUMENT_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def limit_document_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce scan and Arrow batch sizes for actions on tables where a row can hold a whole file."""
    return configured(spark, _DOCUMENT_BATCH_SETTINGS)


def reads_documents(job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job to run under `limit_document_batch_size`.

    The job's first argument must be a warehouse. Any stream it starts keeps the settings.
    """

    @wraps(job)
    def wrapper(warehouse, *args, **kwargs) -> T:
        with limit_document_batch_size(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class InputFolder:
    """Reads input tables with their declared schemas, avoiding a schema inference job."""

    spark: SparkSession
    path: str

    def __contains__(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path_of(table))

    def read(self, table: str) -> DataFrame:
        """Read a table with its columns in declared order, regardless of how it is partitioned."""
        df = (
            self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table]))
            .parquet(self.path_of(table))
            .selectExpr(*TABLE_SCHEMAS[table])
        )
        return (
            self._spread(table, df)
            if DOCUMENT_COLUMNS & TABLE_SCHEMAS[table].keys()
            else df
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's files as they arrive. A backlog is read in micro-batches limited by file count or bytes."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE
            )
        # The file source rejects a single file unless its path is a glob pattern, so wrap the name in braces.
        is_folder = filesystem.is_folder(self.spark, self.path_of(table))
        df = reader.parquet(
            self.path_of(table) if is_folder else f"{self.path}/{{{table}.parquet}}"
        )
        return df.selectExpr(*TABLE_SCHEMAS[table])

    def path_of(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def _spread(self, table: str, documents: DataFrame) -> DataFrame:
        """Repartition a table with fewer row groups than cores, since scans split only at row group boundaries."""
        num_cores = self.spark.sparkContext.defaultParallelism
        num_files = len(documents.inputFiles())
        if num_files >= num_cores:
            return documents
        size_bytes = filesystem.size_in_bytes(self.spark, self.path_of(table))
        num_partitions = min(num_cores, size_bytes // _TASK_BYTES)
        return (
            documents.repartition(num_partitions)
            if num_partitions > max(num_files, size_bytes // _ROW_GROUP_BYTES)
            else documents
        )
