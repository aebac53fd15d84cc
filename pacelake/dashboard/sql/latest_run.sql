-- uses: road_runs
SELECT DISTINCT ON (athlete_id)
       athlete_id, activity_id, name, date_day, distance_km, avg_pace_min_per_km AS avg_pace
FROM road_runs
ORDER BY start_date DESC NULLS FIRST, activity_id DESC
