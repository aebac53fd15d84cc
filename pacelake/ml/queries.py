"""Query entry points that train a model on a data directory, save it, and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pacelake.ml.heartrate_fill import impute_heartrates
from pacelake.ml.race_times import predict_race_times
from pacelake.ml.segments import segment_athletes
from pacelake.ml.workout_types import classify_workout_types
from pacelake.models.catalog import Models
from pacelake.sources.tables import InputFolder
from pacelake.warehouse import Warehouse


def workout_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a workout type for every valid run."""
    activities = InputFolder(spark, data_dir).read("raw_activities")
    return classify_workout_types(Warehouse.scratch(spark, "workout-types"), activities)


def heartrate_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average heart rate for runs that are missing one and for the holdout set."""
    activities = InputFolder(spark, data_dir).read("raw_activities")
    return impute_heartrates(Warehouse.scratch(spark, "heartrates"), activities)


def race_time_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2027, 2, 1)
) -> DataFrame:
    """Predict the time of every race on or after `cutoff_date`, training on earlier races."""
    runs = Models.over_folder(spark, data_dir).run_facts
    return predict_race_times(Warehouse.scratch(spark, "race-times"), runs, cutoff_date)


def athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's profile, assigned to one of four segments."""
    return segment_athletes(
        Warehouse.scratch(spark, "segments"),
        Models.over_folder(spark, data_dir).run_facts,
    )
