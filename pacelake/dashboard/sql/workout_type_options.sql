-- uses: stg_activities
SELECT DISTINCT athlete_id, workout_type,
       dense_rank() OVER (PARTITION BY athlete_id ORDER BY workout_type)::INT AS option_no
FROM stg_activities
