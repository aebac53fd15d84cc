-- uses: road_runs, presets
SELECT athlete_id, preset, workout_type, avg(average_cadence) AS avg_cadence
FROM road_runs
JOIN presets ON date_day BETWEEN first_day AND last_day
GROUP BY ALL
