"""Data quality audits for the bronze tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from pacelake.functions.labels import first_matching_label
from pacelake.functions.measures import round_float_noise, total
from pacelake.models.catalog import Models
from pacelake.models.silver import RUN_SPORTS, is_valid_run
from pacelake.schemas import BRONZE_KEYS

# Child table -> (foreign key column, parent table).
FOREIGN_KEYS = {
    "raw_activities": ("gear_id", "raw_gear"),
    "raw_streams": ("activity_id", "raw_activities"),
    "raw_laps": ("activity_id", "raw_activities"),
}

# Accepted range for the ratio of a run's lap totals to its summary values.
RATIO_TOLERANCE_BOUNDS = (0.98, 1.02)


def count_exclusion_reasons(raw_activities: DataFrame) -> DataFrame:
    """Count each athlete's activities by outcome: valid, or the first matching exclusion reason."""

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    reasons = [
        (is_not_true(col("sport_type").isin(*RUN_SPORTS)), "not_a_run"),
        (col("average_heartrate").isNull(), "no_heartrate"),
        (col("gear_id").isNull(), "no_gear"),
        (is_not_true(col("distance") > 0), "no_distance"),
        (is_not_true(col("moving_time") > 0), "no_moving_time"),
        (col("average_cadence").isNull(), "no_cadence"),
    ]
    count = col("activity_count")
    return (
        raw_activities.groupBy(
            "athlete_id", first_matching_label(reasons, "valid").alias("outcome")
        )
        .agg(F.count("*").alias("activity_count"))
        .withColumn(
            "share", count / F.sum(count).over(Window.partitionBy("athlete_id"))
        )
    )


def audit_integrity(models: Models) -> DataFrame:
    """Check primary key uniqueness and referential integrity, returning one row per table and check."""
    checks = []
    for table, keys in BRONZE_KEYS.items():
        counts = models[table].groupBy(*keys).count()
        checks.append(
            _summarize_check(table, "duplicate_key", counts, col("count") > 1)
        )
    for table, (foreign_key, parent_table) in FOREIGN_KEYS.items():
        parent_keys = (
            models[parent_table]
            .select(foreign_key, lit(True).alias("is_known"))
            .distinct()
        )
        counts = (
            models[table]
            .groupBy(foreign_key)
            .count()
            .join(parent_keys, foreign_key, "left")
        )
        is_orphan = col(foreign_key).isNotNull() & col("is_known").isNull()
        checks.append(_summarize_check(table, "missing_parent", counts, is_orphan))
    return reduce(DataFrame.unionByName, checks).withColumn(
        "success", col("bad_rows") == 0
    )


def reconcile_laps(raw_activities: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """Check that each valid run has contiguous lap indexes and lap totals within tolerance of its summary."""
    lap_totals = raw_laps.groupBy("activity_id").agg(
        F.count("*").alias("laps"),
        ((F.min("lap_index") == 1) & (F.max("lap_index") == F.count("*"))).alias(
            "is_gapless"
        ),
        total("distance").alias("lap_distance"),
        total("moving_time").alias("lap_time"),
    )
    distance_ratio = round_float_noise(col("lap_distance") / col("distance"))
    time_ratio = round_float_noise(col("lap_time") / col("moving_time"))
    is_match = distance_ratio.between(*RATIO_TOLERANCE_BOUNDS) & time_ratio.between(
        *RATIO_TOLERANCE_BOUNDS
    )
    status_rules = [
        (col("laps").isNull(), "no_laps"),
        (~col("is_gapless"), "index_gap"),
        (~is_match, "mismatch"),
    ]
    return (
        raw_activities.filter(is_valid_run())
        .join(lap_totals, "activity_id", "left")
        .select(
            "activity_id",
            "athlete_id",
            zeroifnull("laps").alias("lap_count"),
            distance_ratio.alias("distance_ratio"),
            time_ratio.alias("time_ratio"),
            first_matching_label(status_rules, "ok").alias("status"),
        )
    )


def _summarize_check(
    table: str, check: str, counts: DataFrame, is_violation: Column
) -> DataFrame:
    return counts.agg(
        lit(table).alias("table_name"),
        lit(check).alias("check_name"),
        total("count").alias("rows_checked"),
        total(when(is_violation, col("count"))).alias("bad_rows"),
        count_if(is_violation).alias("bad_keys"),
    )
