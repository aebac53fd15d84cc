-- uses: activity_deliveries, sensor_deliveries
SELECT DISTINCT ON (activity.delivery_id)
       activity.delivery_id, activity.activity_id, activity.fetched_at, sensor.delivery_id AS stream_delivery_id,
       (epoch_us(sensor.fetched_at) - epoch_us(activity.fetched_at)) // 1000000 AS wait_seconds
FROM activity_deliveries AS activity
LEFT JOIN sensor_deliveries AS sensor
    ON sensor.activity_id = activity.activity_id
    AND sensor.fetched_at BETWEEN activity.fetched_at AND activity.fetched_at + INTERVAL 30 MINUTE
WHERE activity.activity_id IS NOT NULL
ORDER BY sensor.fetched_at, sensor.delivery_id
