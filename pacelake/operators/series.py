"""Gap filling and windows for daily time series. Rows per key are bounded by the calendar, regardless of skew."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from pacelake.functions.dates import date_sequence
from pacelake.periods import Period, span
from pacelake.session import estimate_num_partitions

_SPARSE_BYTES_PER_TASK = 128 << 10


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one `date_day` row for each day in the period."""
    day = date_add(lit(period.start), col("id").cast("int"))
    return spark.range(period.length, numPartitions=1).select(day.alias("date_day"))


def day_in_period_or_null(period: Period) -> Column:
    """Return a grouping column for `fill_missing_days`: `date_day` within the period, otherwise null."""
    day = col("date_day")
    return when(day.between(period.start, period.end), day).alias("date_day")


def fill_missing_days(
    sparse_df: DataFrame,
    keys: Sequence[str],
    start_date: date | Column,
    end_date: date,
    fill_values: Mapping[str, object],
) -> DataFrame:
    """Return one row per key and day from `start_date` to `end_date`, using `fill_values` for missing days.

    `sparse_df` must have at most one row per key and `date_day`; a row with a null day is a placeholder for its key.
    Each row is exploded into the days up to the next row, which avoids a calendar join and leaves the result
    partitioned by key for downstream windows. Columns not in `fill_values` are copied unchanged.
    """
    day = col("date_day")
    first_day = lit(start_date)
    date_window = Window.partitionBy(*keys).orderBy(day.asc_nulls_first())
    # Repartition explicitly, or Spark would size partitions for the sparse input rather than the exploded output.
    partitioned_df = sparse_df.repartition(
        estimate_num_partitions(sparse_df, _SPARSE_BYTES_PER_TASK), *keys
    )
    exploded_df = partitioned_df.withColumns(
        {
            "_from": greatest(first_day, when(row_number().over(date_window) > 1, day)),
            "_to": least(lit(end_date), date_sub(lead(day).over(date_window), 1)),
        }
    ).withColumn("_day", explode(date_sequence(col("_from"), col("_to"))))
    is_original_day = col("_day") == day
    filled_columns = {
        name: coalesce(when(is_original_day, col(name)), lit(value))
        for name, value in fill_values.items()
    }
    return exploded_df.withColumns({**filled_columns, "date_day": col("_day")}).drop(
        "_from", "_to", "_day"
    )


def trailing_window(
    num_rows: int, order: str, keys: Sequence[str] = ("athlete_id",)
) -> WindowSpec:
    """Return a rolling window of up to `num_rows` rows, ending at the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(1 - num_rows, Window.currentRow)
    )


def cross_join_periods(df: DataFrame, periods: list[Period]) -> DataFrame:
    """Repeat each row for each period, adding `preset`, `period_start`, `period_end` and `previous_start`."""
    period_structs = [
        struct(
            lit(period.name).alias("preset"),
            lit(period.start).alias("period_start"),
            lit(period.end).alias("period_end"),
            lit(period.previous().start).alias("previous_start"),
        )
        for period in periods
    ]
    return df.select("*", inline(array(*period_structs)))


def join_matching_periods(
    df: DataFrame, periods: list[Period], date_column: str = "date_day"
) -> DataFrame:
    """Join each row to the periods that contain its date, adding the same columns as `cross_join_periods`."""
    date_range = span(periods)
    joined_df = cross_join_periods(
        df.filter(col(date_column).between(date_range.start, date_range.end)), periods
    )
    return joined_df.filter(
        col(date_column).between(col("period_start"), col("period_end"))
    )
