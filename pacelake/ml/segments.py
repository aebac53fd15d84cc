"""Cluster athletes by training profile."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, lit, log

from pacelake.functions.measures import round_float_noise, is_plausible_pace
from pacelake.ml.training import publish
from pacelake.session import cached, run_concurrently
from pacelake.warehouse import Warehouse

SEGMENTS = 4
SEGMENT_CENTRES = "learned.segment_centres"

_MEANS = {
    "mean_distance_km": "distance_km",
    "mean_pace": "avg_pace_min_per_km",
    "mean_heartrate": "average_heartrate",
}
_FEATURE_COLUMNS = ["log_run_count", "distance_km", "pace", "heartrate"]
# K-means can converge to a poor local optimum, so run it with several seeds and keep the lowest-cost model.
_KMEANS_RESTARTS = 3


def segment_athletes(
    warehouse: Warehouse, runs: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster athletes by run count and mean distance, pace and heart rate, and write the centroids."""
    profiles = (
        runs.filter(is_plausible_pace(col("avg_pace_min_per_km")))
        .groupBy("athlete_id")
        .agg(
            count("*").alias("run_count"),
            *(avg(column).alias(name) for name, column in _MEANS.items())
        )
    )
    # Round first, or standardization would amplify floating-point noise in a constant feature to unit variance.
    feature_exprs = [
        log("run_count"),
        *(round_float_noise(col(name)) for name in _MEANS),
    ]
    with cached(
        profiles.withColumns(dict(zip(_FEATURE_COLUMNS, feature_exprs, strict=True)))
    ) as features_df:
        model = _fit_clusters(features_df, num_segments)
        clustered = (
            model.transform(features_df)
            if model
            else features_df.withColumn("segment", lit(0))
        )
        centroid_aggs = [
            count("*").alias("athletes"),
            *(avg(name).alias(name) for name in _FEATURE_COLUMNS),
        ]
        warehouse.replace(
            SEGMENT_CENTRES, clustered.groupBy("segment").agg(*centroid_aggs)
        )
        metrics = {"athletes": count("*"), "segments": count_distinct("segment")}
        return publish(
            warehouse,
            "segments",
            model,
            clustered.select(*profiles.columns, "segment"),
            metrics,
        )


def _fit_clusters(features_df: DataFrame, num_segments: int) -> PipelineModel | None:
    """Fit k-means with k capped at the number of distinct points. Return None if k < 2, which k-means rejects."""
    num_clusters = (
        features_df.select(*_FEATURE_COLUMNS).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return None
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
    ]
    preprocessor = Pipeline(stages=stages).fit(features_df)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, predictionCol="segment", seed=seed, maxIter=50, tol=0.01
        )
        return kmeans.fit(preprocessor.transform(features_df))

    models = run_concurrently(
        features_df.sparkSession,
        [partial(fit_kmeans, seed) for seed in range(_KMEANS_RESTARTS)],
    )
    return PipelineModel(
        [
            *preprocessor.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )
