-- uses: road_runs
SELECT activity_id, athlete_id, date_day, name, distance_km, avg_pace_min_per_km, average_heartrate, workout_type
FROM road_runs
WHERE date_day BETWEEN DATE '2026-05-20' AND DATE '2027-05-19'
