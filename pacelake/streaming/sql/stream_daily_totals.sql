-- uses: land_activities
SELECT athlete_id, start_date::DATE AS date_day, count(*) AS total_runs, sum(distance / 1000) AS total_distance_km,
       sum(moving_time / 60) AS total_moving_time_min, coalesce(sum(total_elevation_gain), 0) AS total_elevation_m
FROM land_activities
WHERE sport_type IN ('Run', 'TrailRun') AND distance > 0 AND moving_time > 0
  AND COLUMNS(['start_date', 'average_heartrate', 'average_cadence', 'gear_id']) IS NOT NULL
GROUP BY ALL
