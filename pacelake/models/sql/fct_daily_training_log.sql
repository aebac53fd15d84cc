-- uses: run_facts
SELECT athlete_id, date_day, count(activity_id) AS total_runs,
       coalesce(sum(distance_km), 0) AS total_distance_km,
       coalesce(sum(moving_time_min), 0) AS total_moving_time_min,
       coalesce(sum(elevation_m), 0) AS total_elevation_m,
       count(activity_id) = 0 AS is_rest_day
FROM (
    SELECT athlete_id,
           unnest(generate_series(DATE '2026-04-01', DATE '2027-05-19', INTERVAL 1 DAY))::DATE AS date_day
    FROM (SELECT DISTINCT athlete_id FROM run_facts)
)
LEFT JOIN run_facts USING (athlete_id, date_day)
GROUP BY athlete_id, date_day
