"""Materialize intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pacelake.session import configured, materialize, temporary_folder

# A materialized step no longer needs its shuffle files, which would accumulate if left to the garbage collector.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def saved(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint and clean up its shuffle files."""
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows.select("*"))


@contextmanager
def saved_as_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `saved`, but write a compressed Parquet table, for large results. The table is deleted on context exit."""
    spark = rows.sparkSession
    with temporary_folder(spark, "step") as folder:
        with configured(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
