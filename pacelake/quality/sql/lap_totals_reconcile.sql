-- uses: stg_activities
SELECT activity_id, athlete_id, count(lap_index) AS lap_count,
       if(lap_count > 0, round(sum(coalesce(lap.distance, 0)) / any_value(run.distance), 9), NULL) AS distance_ratio,
       if(lap_count > 0, round(sum(coalesce(lap.moving_time, 0)) / any_value(run.moving_time), 9), NULL) AS time_ratio,
       CASE WHEN lap_count = 0 THEN 'no_laps'
            WHEN list(lap_index ORDER BY lap_index) <> generate_series(1, lap_count) THEN 'index_gap'
            WHEN least(distance_ratio, time_ratio) < 0.98 OR greatest(distance_ratio, time_ratio) > 1.02 THEN 'mismatch'
            ELSE 'ok' END AS status
FROM raw_activities AS run
SEMI JOIN stg_activities USING (activity_id)
LEFT JOIN raw_laps AS lap USING (activity_id)
GROUP BY activity_id, athlete_id
