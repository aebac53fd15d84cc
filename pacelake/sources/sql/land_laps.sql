-- uses: delivered_laps
SELECT * EXCLUDE (fetched_at, supplied) FROM delivered_laps
