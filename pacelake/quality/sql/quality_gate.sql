-- uses: run_facts
WITH checked (suite, expectation, column_name, element_count, null_count, unexpected_count) AS (
    SELECT 'bronze', 'not_null', column_name, total, total - filled, total - filled
    FROM (SELECT count(*) AS total, count(COLUMNS(['activity_id', 'start_date', 'sport_type'])) FROM raw_activities)
    UNPIVOT (filled FOR column_name IN (activity_id, start_date, sport_type))
    UNION ALL
    SELECT 'bronze', 'unique', 'activity_id', count(*), count(*) - count(activity_id), count(*) FILTER (copies > 1)
    FROM (SELECT activity_id, count(activity_id) OVER (PARTITION BY activity_id) AS copies FROM raw_activities)
    UNION ALL
    SELECT 'silver', 'not_null', 'activity_id', count(*), count(*) - count(activity_id), count(*) - count(activity_id)
    FROM stg_activities
    UNION ALL
    SELECT 'silver', 'between', 'distance_km', count(*), count(*) - count(distance_km),
           count(*) FILTER (distance_km < 0)
    FROM stg_activities
    UNION ALL
    SELECT 'silver', 'between', 'avg_pace_min_per_km', count(*), count(*) - count(avg_pace_min_per_km),
           count(*) FILTER (avg_pace_min_per_km NOT BETWEEN 2 AND 30)
    FROM stg_activities
    UNION ALL
    SELECT 'gold', 'not_negative', 'distance_km', count(*), count(*) - count(distance_km),
           count(*) FILTER (distance_km < 0)
    FROM run_facts
)
SELECT *, unexpected_count = 0 AS success, max(unexpected_count) OVER () = 0 AS gate_passed
FROM checked
