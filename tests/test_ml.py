from collections import defaultdict
from datetime import date
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr, when

from pacelake.ml import queries
from pacelake.ml.heartrate_fill import impute_heartrates
from pacelake.ml.race_times import predict_race_times
from pacelake.ml.segments import SEGMENT_CENTRES, segment_athletes
from pacelake.ml.workout_types import classify_workout_types
from pacelake.models.catalog import Models
from tests.builders import run
from tests.comparing import assert_same_rows, run_reference_sql, records, values

HOLDOUT_FILTER = "activity_id % 5 = 0"


def test_workout_classifier_is_accurate_on_holdout_set(
    spark, large_data_dir, warehouse
):
    activities_df = Models.over_folder(spark, large_data_dir)["raw_activities"]
    rows = records(classify_workout_types(warehouse, activities_df))
    assert values(rows, "activity_id") == values(
        run_reference_sql(large_data_dir, "stg_activities"), "activity_id"
    )
    accuracy = mean(
        row["predicted_type"] == row["named_type"]
        for row in rows
        if row["held_out"] and row["named_type"]
    )
    assert accuracy >= 0.9
    report = warehouse.reopen().read("reports.workout_types").first()
    assert report.accuracy == pytest.approx(accuracy)
    assert PipelineModel.load(report.model_path).stages

    renamed_df = activities_df.withColumn(
        "name", when(expr(HOLDOUT_FILTER), "Race").otherwise(col("name"))
    )
    columns = "activity_id", "predicted_type"
    assert values(classify_workout_types(warehouse, renamed_df), *columns) == values(
        rows, *columns
    )


def test_heartrate_imputation_beats_mean_baseline_without_leakage(
    spark, data_dir, warehouse
):
    activities_df = Models.over_folder(spark, data_dir)["raw_activities"]
    imputed_df = impute_heartrates(warehouse, activities_df)
    assert all(30 <= rate <= 220 for rate in values(imputed_df, "predicted_heartrate"))
    holdout_rows = records(imputed_df.filter("held_out"))
    mae = mean(
        abs(row["predicted_heartrate"] - row["actual_heartrate"])
        for row in holdout_rows
    )
    report = warehouse.read("reports.heartrates").first()
    assert report.mean_absolute_error == pytest.approx(mae)
    assert mae <= 0.55 * report.error_of_overall_mean

    shifted_heartrate = col("average_heartrate") + when(
        expr(HOLDOUT_FILTER), 25
    ).otherwise(0)
    altered_df = activities_df.withColumn("average_heartrate", shifted_heartrate).drop(
        "max_heartrate", "calories"
    )
    assert_same_rows(
        impute_heartrates(warehouse, altered_df).drop("actual_heartrate"),
        imputed_df.drop("actual_heartrate"),
    )


def test_race_time_predictions_are_accurate_after_training_cutoff(
    spark, large_data_dir
):
    runs = run_reference_sql(large_data_dir, "run_facts")
    eligible_runs = [
        row for row in runs if row["date_day"] and 2 <= row["avg_pace_min_per_km"] <= 30
    ]
    run_dates = defaultdict(list)
    for activity in eligible_runs:
        run_dates[activity["athlete_id"]].append(activity["date_day"])
    prior_runs = {
        race["activity_id"]: sum(
            1 <= (race["date_day"] - day).days <= 42
            for day in run_dates[race["athlete_id"]]
        )
        for race in eligible_runs
        if race["workout_type"] == "Race" and race["date_day"] >= date(2027, 2, 1)
    }
    rows = records(queries.race_time_model(spark, large_data_dir))
    assert values(rows, "activity_id", "prior_runs") == sorted(
        pair for pair in prior_runs.items() if pair[1] >= 3
    )
    assert (
        median(
            abs(row["predicted_seconds"] / row["actual_seconds"] - 1) for row in rows
        )
        <= 0.045
    )


def test_race_time_prediction_does_not_leak_race_day_or_future_data(folder, warehouse):
    prior_runs = [
        run(10 * month + day, f"2027-0{month}-0{day}")
        for month in (1, 3)
        for day in (1, 2, 3)
    ]
    folder.add(
        "raw_activities",
        *prior_runs,
        run(1, "2027-01-09", name="Race", moving_time=2400),
    )
    races = [
        run(2, "2027-03-09", name="Race"),
        run(3, "2027-03-09", name="Race", moving_time=9000),
    ]
    runs_df = (
        folder.add("raw_activities", *races, run(4, "2027-03-10", moving_time=9000))
        .models()
        .run_facts
    )
    predictions = values(
        predict_race_times(warehouse, runs_df, date(2027, 2, 1)), "predicted_seconds"
    )
    assert predictions == pytest.approx([2400, 2400])
    assert (
        values(
            predict_race_times(warehouse, runs_df, date(2027, 1, 1)),
            "predicted_seconds",
        )
        == [None] * 3
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_athlete_segments_form_compact_clusters(spark, data_root, warehouse, scale):
    rows = records(
        segment_athletes(
            warehouse, Models.over_folder(spark, str(data_root / scale)).run_facts
        )
    )
    mean_columns = ("mean_distance_km", "mean_pace", "mean_heartrate")
    features = np.array(
        [
            [np.log(row["run_count"]), *(row[name] for name in mean_columns)]
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= 0.7 * (features**2).sum()
    )
    assert sum(values(warehouse.reopen().read(SEGMENT_CENTRES), "athletes")) == len(
        rows
    )


def test_models_train_on_single_run(folder):
    folder.add("raw_activities", run(1, name="Tempo"), run(5, athlete_id=2))
    folder.add("raw_activities", run(6, athlete_id=3, average_heartrate=None))
    assert values(folder.query("workout_type_model"), "predicted_type") == [
        "Tempo",
        "Tempo",
    ]
    assert values(folder.query("heartrate_fill_model"), "predicted_heartrate") == [
        150.0,
        150.0,
    ]
    assert values(folder.query("athlete_segments"), "segment") == [0, 0]
    folder.add("raw_activities", run(7, athlete_id=4, distance=5000.0))
    assert set(values(folder.query("athlete_segments"), "segment")) == {0, 1}


def test_predictions_are_null_without_training_rows(folder):
    folder.add("raw_activities", run(5, name="Tempo"))
    assert values(folder.query("workout_type_model"), "predicted_type") == [None]
    assert values(folder.query("heartrate_fill_model"), "predicted_heartrate") == [None]
