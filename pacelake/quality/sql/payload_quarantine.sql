-- uses: activity_deliveries, sensor_deliveries, gear_deliveries
SELECT feed, delivery_id, athlete_id, fetched_at, if(doc IS NULL, 'not_object', flaw) AS reason
FROM (
    SELECT *, 'activity' AS feed, if(activity_id IS NULL, 'no_id', NULL) AS flaw FROM activity_deliveries
    UNION ALL BY NAME
    SELECT *, 'gear' AS feed, if(gear_id IS NULL, 'no_id', NULL) AS flaw FROM gear_deliveries
    UNION ALL BY NAME
    SELECT *, 'stream' AS feed,
           CASE WHEN is_ragged THEN 'ragged'
                WHEN json_keys(doc) <> [] AND NOT json_exists(doc, 'time') THEN 'no_time' END AS flaw
    FROM sensor_deliveries
)
WHERE reason IS NOT NULL
