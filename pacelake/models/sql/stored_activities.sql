-- The stored activities, with their instants as UTC clock times.
SELECT * REPLACE (start_date AT TIME ZONE 'UTC' AS start_date, ingested_at AT TIME ZONE 'UTC' AS ingested_at)
FROM raw_activities
