-- uses: stored_samples
SELECT * EXCLUDE (heartrate, cadence) RENAME (distance AS cumulative_distance_m)
FROM stored_samples
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
