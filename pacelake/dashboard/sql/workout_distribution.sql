-- uses: road_runs, presets
SELECT athlete_id, preset, workout_type, count(*) AS run_count
FROM road_runs
JOIN presets ON date_day BETWEEN first_day AND last_day
GROUP BY ALL
