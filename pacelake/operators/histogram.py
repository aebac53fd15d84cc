"""Histograms with fixed-width bins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, zeroifnull

from pacelake.session import materialize


def compute_histogram(df: DataFrame, column: str, bin_width: int) -> DataFrame:
    """Count a column's values in `[bin_start, bin_end)` bins, including empty bins between the minimum and maximum."""
    counts_df = materialize(
        df.dropna(subset=column)
        .groupBy(floor(col(column) / bin_width).alias("id"))
        .count()
    )
    min_bin, max_bin, total_count = counts_df.agg(
        F.min("id"), F.max("id"), F.sum("count")
    ).first()
    bins_df = (
        df.sparkSession.range(min_bin, max_bin + 1)
        if total_count
        else df.sparkSession.range(0)
    )
    bin_start = col("id") * bin_width
    row_count = zeroifnull("count")
    return bins_df.join(counts_df, "id", "left").select(
        bin_start.cast("int").alias("bin_start"),
        (bin_start + bin_width).cast("int").alias("bin_end"),
        row_count.alias("row_count"),
        (row_count / lit(total_count)).alias("share"),
    )
