-- The plain merge, with the last delivered position and speed of each sample put in.
-- uses: upsert_streams
SELECT merged.* REPLACE (
    if(has_position, if(len(latlng) = 2, latlng[1], NULL), latitude) AS latitude,
    if(has_position, if(len(latlng) = 2, latlng[2], NULL), longitude) AS longitude,
    if(has_speed, speed, velocity) AS velocity
)
FROM upsert_streams AS merged
LEFT JOIN (
    SELECT DISTINCT ON (activity_id, time_offset) activity_id, time_offset, latlng, true AS has_position
    FROM delivered_samples
    WHERE list_contains(supplied, 'latlng')
    ORDER BY fetched_at DESC, delivery_id DESC, sample_no DESC
) USING (activity_id, time_offset)
LEFT JOIN (
    SELECT DISTINCT ON (activity_id, time_offset) activity_id, time_offset, velocity AS speed, true AS has_speed
    FROM delivered_samples
    WHERE list_contains(supplied, 'velocity_smooth')
    ORDER BY fetched_at DESC, delivery_id DESC, sample_no DESC
) USING (activity_id, time_offset)
