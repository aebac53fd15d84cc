"""Impute the average heart rate of runs recorded without a monitor, which the analytics otherwise drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from pacelake.functions.measures import clamp, to_kilometres, pace, total
from pacelake.ml import features
from pacelake.ml.training import fit_linear, predict, publish
from pacelake.models.silver import is_timed_run
from pacelake.session import cached
from pacelake.warehouse import Warehouse

HEARTRATE_RANGE = (30.0, 220.0)


def impute_heartrates(warehouse: Warehouse, raw_activities: DataFrame) -> DataFrame:
    """Predict heart rate as the athlete's baseline plus a residual learned from pace, distance, cadence and terrain."""
    actual = col("actual_heartrate")
    held_out = col("held_out")
    km = to_kilometres(col("distance"))
    timed_runs = (
        raw_activities.filter(is_timed_run())
        .withColumnRenamed("average_heartrate", "actual_heartrate")
        .withColumn("held_out", actual.isNotNull() & features.is_held_out())
        .withColumn("known", when(~held_out, clamp(actual, *HEARTRATE_RANGE)))
    )
    global_mean = lit(timed_runs.agg(avg("known")).first()[0]).cast("double")
    feature_exprs = {
        "log_pace": features.log_pace(pace(col("moving_time"), col("distance"))),
        "log_distance": features.log_distance(km),
        "cadence": clamp(col("average_cadence"), 50, 120),
        "surge": features.surge(),
        "climb": features.climb_per_km(col("total_elevation_gain"), km),
        "trail": features.is_trail(),
    }
    # Smooth with the global mean as one pseudo-observation, to cover athletes with little or no heart rate data.
    baseline = (total("known") + global_mean) / (count("known") + 1)
    passthrough_cols = ["activity_id", "athlete_id", "held_out", "actual_heartrate"]
    runs = features.center_by_athlete(
        timed_runs, feature_exprs, baseline=baseline
    ).select(
        *passthrough_cols,
        "baseline",
        (col("known") - col("baseline")).alias("shift"),
        *feature_exprs
    )
    with cached(runs):
        model = fit_linear(runs.dropna(subset="shift"), list(feature_exprs), "shift")
        estimate = clamp(col("baseline") + col("prediction"), *HEARTRATE_RANGE).alias(
            "predicted_heartrate"
        )
        output = predict(model, runs.filter(held_out | actual.isNull())).select(
            *passthrough_cols, estimate
        )
        metrics = {
            "held_out_runs": count_if(held_out),
            "mean_absolute_error": avg(F.abs(col("predicted_heartrate") - actual)),
            "error_of_overall_mean": avg(F.abs(global_mean - actual)),
        }
        return publish(warehouse, "heartrates", model, output, metrics)
