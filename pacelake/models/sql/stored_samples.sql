-- The stored samples, with their instants as UTC clock times.
SELECT * REPLACE (ingested_at AT TIME ZONE 'UTC' AS ingested_at)
FROM raw_streams
