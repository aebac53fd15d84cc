-- uses: fct_daily_training_log
SELECT athlete_id, year(date_day)::INT AS year, month(date_day)::INT AS month,
       date_trunc('month', date_day)::DATE AS month_start_date, sum(total_runs)::BIGINT AS total_runs,
       sum(COLUMNS(['total_distance_km', 'total_moving_time_min', 'total_elevation_m']))
FROM fct_daily_training_log
GROUP BY ALL
