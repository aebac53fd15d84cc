WITH used AS (
    SELECT *
    FROM fit_records
    WHERE activity_id IS NOT NULL AND recorded_at IS NOT NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY activity_id)
)
SELECT DISTINCT ON (activity_id, time_offset) * EXCLUDE (record_no, ingested_at)
FROM (
    SELECT * FROM raw_streams SEMI JOIN used USING (activity_id)
    UNION ALL BY NAME
    SELECT activity_id, record_no,
           ((epoch_us(recorded_at) - min(epoch_us(recorded_at)) OVER (PARTITION BY activity_id)) // 1000000)::INT
               AS time_offset,
           heart_rate AS heartrate, cadence, position_lat * (180 / 2 ** 31) AS latitude,
           position_long * (180 / 2 ** 31) AS longitude, altitude, speed AS velocity, distance, 'fit' AS source
    FROM used
)
ORDER BY record_no DESC NULLS LAST
