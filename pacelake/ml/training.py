"""Shared helpers for training jobs: fitting, saving and reporting."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from pacelake.functions.columns import alias_columns
from pacelake.session import run_concurrently
from pacelake.warehouse import Warehouse

log = logging.getLogger(__name__)

# A small ridge penalty keeps the normal equations solvable when features are constant or collinear.
_RIDGE_PENALTY = 0.001


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel | None:
    """Fit a linear regression in a single pass. Return None if the training set is empty."""
    if train_df.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LinearRegression(labelCol=label_col, solver="normal", regParam=_RIDGE_PENALTY),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(
    model: PipelineModel | None,
    df: DataFrame,
    output_col: str = "prediction",
    data_type: str = "double",
) -> DataFrame:
    """Add the model's output column, or an all-null column if no model could be trained."""
    return (
        model.transform(df)
        if model
        else df.withColumn(output_col, lit(None).cast(data_type))
    )


def publish(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel | None,
    output: DataFrame,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Save a model, and commit its output as `learned.<name>` and a one-row report as `reports.<name>`.

    The report contains the `metrics`, which are aggregates over the output, and the path of the saved model.
    """
    model_path = warehouse.new_folder(f"models.{name}") if model else None

    def write_tables() -> DataFrame:
        saved_output = warehouse.replace(f"learned.{name}", output)
        report = saved_output.agg(
            *alias_columns(metrics), lit(model_path).cast("string").alias("model_path")
        )
        log.info(
            "Trained %s: %s",
            name,
            warehouse.replace(f"reports.{name}", report).first().asDict(),
        )
        return saved_output

    def save_model() -> None:
        if model:
            model.save(model_path)

    saved_output, _ = run_concurrently(warehouse.spark, [write_tables, save_model])
    warehouse.commit()
    return saved_output
