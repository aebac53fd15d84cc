-- uses: land_streams, land_laps
SELECT *, count(*) AS copies
FROM (
    SELECT 'activities' AS target, sync_id AS batch_id, activity_id, 0 AS sub_key
    FROM activity_deliveries
    WHERE activity_id IS NOT NULL
    UNION ALL SELECT 'streams', delivery_id, activity_id, time_offset FROM land_streams
    UNION ALL SELECT 'laps', delivery_id, activity_id, lap_index FROM land_laps
)
GROUP BY ALL
HAVING copies > 1
