"""Predict a workout type for every run, using training labels derived from activity names."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, count, lit, nullif, when

from pacelake.functions.labels import DEFAULT_WORKOUT, workout_type
from pacelake.functions.measures import clamp, to_kilometres, pace
from pacelake.ml import features
from pacelake.ml.training import predict, publish
from pacelake.models.silver import is_valid_run
from pacelake.session import cached
from pacelake.warehouse import Warehouse


def classify_workout_types(
    warehouse: Warehouse, raw_activities: DataFrame
) -> DataFrame:
    """Classify runs using features centered on the athlete's mean. Activity names are used only for labels."""
    heartrate = col("average_heartrate")
    feature_exprs = {
        "log_pace": features.log_pace(pace(col("moving_time"), col("distance"))),
        "log_distance": features.log_distance(to_kilometres(col("distance"))),
        "heartrate": clamp(heartrate, 30, 220),
        "heartrate_peak": clamp(col("max_heartrate") - heartrate, 0, 60),
        "cadence": clamp(col("average_cadence"), 50, 120),
        "surge": features.surge(),
    }
    runs = features.center_by_athlete(
        raw_activities.filter(is_valid_run()), feature_exprs
    ).select(
        "activity_id",
        nullif(workout_type(col("name")), lit(DEFAULT_WORKOUT)).alias("named_type"),
        features.is_held_out().alias("held_out"),
        *feature_exprs,
    )
    named_type = col("named_type")
    held_out = col("held_out")
    with cached(runs):
        model = _fit_naive_bayes(
            runs.filter(named_type.isNotNull() & ~held_out), list(feature_exprs)
        )
        predictions = predict(model, runs, "predicted_type", "string")
        is_correct = when(held_out, col("predicted_type") == named_type)
        metrics = {
            "held_out_runs": count(is_correct),
            "accuracy": avg(is_correct.cast("double")),
        }
        output = predictions.select(
            "activity_id", "named_type", "held_out", "predicted_type"
        )
        return publish(warehouse, "workout_types", model, output, metrics)


def _fit_naive_bayes(
    train_df: DataFrame, feature_cols: list[str]
) -> PipelineModel | None:
    """Fit Gaussian naive Bayes, which is single-pass, deterministic and as accurate here as iterative classifiers."""
    labels = sorted(
        row[0] for row in train_df.select("named_type").distinct().collect()
    )
    if not labels:
        return None
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        NaiveBayes(modelType="gaussian"),
        IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels),
    ]
    label_index = array_position(lit(labels), col("named_type")) - 1
    return Pipeline(stages=stages).fit(train_df.withColumn("label", label_index))
