-- uses: fct_daily_training_log
SELECT athlete_id, year(date_day)::INT AS year, week(date_day)::INT AS week_number,
       min(date_day) AS week_start_date, sum(total_runs)::BIGINT AS total_runs,
       sum(COLUMNS(['total_distance_km', 'total_moving_time_min', 'total_elevation_m'])),
       sum(total_moving_time_min) / nullif(sum(total_distance_km), 0) AS avg_pace_min_per_km
FROM fct_daily_training_log
GROUP BY ALL
