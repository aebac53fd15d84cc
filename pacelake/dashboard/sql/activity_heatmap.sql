-- uses: fct_daily_training_log, road_runs
SELECT athlete_id, date_day, coalesce(km, 0) AS distance_km, coalesce(types, 'None') AS workout_types,
       pace::DOUBLE AS avg_pace,
       coalesce(printf('%d:%02d /km', floor(pace)::BIGINT, floor((pace - floor(pace)) * 60)::INT), 'N/A')
           AS pace_text
FROM fct_daily_training_log
LEFT JOIN (
    SELECT athlete_id, date_day, sum(distance_km) AS km,
           string_agg(DISTINCT workout_type, ', ' ORDER BY workout_type) AS types,
           round((sum(moving_time_min) / sum(distance_km))::DECIMAL(30, 9), 2) AS pace
    FROM road_runs
    GROUP BY ALL
) USING (athlete_id, date_day)
WHERE date_day >= DATE '2026-05-20'
