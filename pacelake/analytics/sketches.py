"""Approximate aggregations using mergeable sketches, whose size does not grow with the input row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sequence,
    trunc,
    when,
)

from pacelake.functions.dates import is_in_period
from pacelake.operators.series import date_spine
from pacelake.periods import Period

PACE_QUANTILES = {"pace_p10": 0.1, "pace_p50": 0.5, "pace_p90": 0.9}
HEARTRATE_QUANTILES = {
    "heartrate_p50": 0.5,
    "heartrate_p90": 0.9,
    "heartrate_p98": 0.98,
}
ACTIVE_DAYS = {"athletes_1d": 1, "athletes_7d": 7, "athletes_30d": 30}
PLAUSIBLE_HEARTRATES = (30, 220)

# Sketch sizes chosen for rank errors of 0.1% and about 0.3%, and a standard error of 0.8% in distinct counts.
_PERCENTILE_ACCURACY = 1000
_KLL_K = 1000
_HLL_LOG2_BUCKETS = 14


def pace_quantiles(runs: DataFrame, period: Period) -> DataFrame:
    """Estimate pace percentiles across all athletes per month and workout type."""
    quantiles = percentile_approx(
        "avg_pace_min_per_km", list(PACE_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        runs.filter(is_in_period(col("start_date"), period))
        .groupBy(trunc("date_day", "month").alias("month_start_date"), "workout_type")
        .agg(
            count("*").alias("run_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(PACE_QUANTILES))
        )
    )


def heartrate_quantiles(runs: DataFrame, raw_streams: DataFrame) -> DataFrame:
    """Estimate heart-rate percentiles per athlete, merging per-activity KLL sketches to avoid shuffling samples."""
    sketch = col("sketch")
    quantiles = [
        kll_sketch_get_quantile_double(sketch, lit(rank)).alias(name)
        for name, rank in HEARTRATE_QUANTILES.items()
    ]
    return (
        raw_streams.filter(col("heartrate").between(*PLAUSIBLE_HEARTRATES))
        .groupBy("activity_id")
        .agg(kll_sketch_agg_double("heartrate", _KLL_K).alias("sketch"))
        .join(runs, "activity_id")
        .groupBy("athlete_id")
        .agg(kll_merge_agg_double(sketch, _KLL_K).alias("sketch"))
        .select(
            "athlete_id",
            kll_sketch_get_n_double(sketch).alias("sample_count"),
            *quantiles
        )
    )


def active_athletes(runs: DataFrame, period: Period) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active athlete counts for each day by merging daily HyperLogLog sketches."""
    lookback_days = max(ACTIVE_DAYS.values()) - 1
    age = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(age < window_days, col("athletes")))
        ).alias(name)
        for name, window_days in ACTIVE_DAYS.items()
    ]
    counts = (
        runs.filter(
            is_in_period(col("start_date"), period.reaching_back(lookback_days))
        )
        .groupBy("date_day")
        .agg(
            count("*").alias("runs"),
            hll_sketch_agg("athlete_id", _HLL_LOG2_BUCKETS).alias("athletes"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("date_day", age).alias("date_day"))
        .agg(F.sum(when(age == 0, col("runs"))).alias("run_count"), *estimates)
    )
    return (
        date_spine(runs.sparkSession, period).join(counts, "date_day", "left").fillna(0)
    )
