-- uses: activity_deliveries, sensor_deliveries, gear_deliveries
WITH bodies AS (
    SELECT 'activity' AS feed, doc,
           ['id', 'activity_id', 'type', 'map', 'splits_metric', 'name', 'sport_type', 'start_date', 'distance',
            'moving_time', 'elapsed_time', 'total_elevation_gain', 'average_speed', 'max_speed',
            'average_heartrate', 'max_heartrate', 'average_cadence', 'calories', 'gear_id', 'start_latlng',
            'map_polyline', 'source'] AS loaded_keys
    FROM activity_deliveries
    UNION ALL SELECT 'stream', doc, ['time', 'heartrate', 'cadence', 'altitude', 'distance'] FROM sensor_deliveries
    UNION ALL SELECT 'gear', doc, ['id', 'name', 'brand_name', 'model_name', 'distance', 'retired'] FROM gear_deliveries
)
SELECT feed, entry.key AS field, count(*) AS present_count, count(*) FILTER (entry.type = 'NULL') AS null_count,
       count(*) / any_value(deliveries) AS present_share, any_value(list_contains(loaded_keys, entry.key)) AS loaded
FROM (SELECT *, count(doc) OVER (PARTITION BY feed) AS deliveries FROM bodies), json_each(doc) AS entry
GROUP BY feed, field
