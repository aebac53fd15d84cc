-- uses: stg_activities
SELECT activity_id, if(avg_pace_min_per_km < 2, 'pace_too_fast', 'pace_too_slow') AS rule, athlete_id,
       'silver' AS suite, avg_pace_min_per_km AS observed
FROM stg_activities
WHERE avg_pace_min_per_km NOT BETWEEN 2 AND 30
UNION ALL
SELECT activity_id, 'start_date_null', athlete_id, 'bronze', NULL FROM raw_activities WHERE start_date IS NULL
UNION ALL
SELECT activity_id, 'sport_type_null', athlete_id, 'bronze', NULL FROM raw_activities WHERE sport_type IS NULL
