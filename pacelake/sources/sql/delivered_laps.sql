-- The splits of accepted deliveries that have an index. `supplied` lists a split's own keys.
-- uses: activity_deliveries
SELECT delivery_id, element_no::INT AS element_no, activity_id,
       if(json_exists(split, 'split'), split ->> 'split', split ->> 'lap_index')::INT AS lap_index,
       unnest(json_transform(split, '{
           "distance": "DOUBLE", "elapsed_time": "INT", "moving_time": "INT", "average_speed": "DOUBLE",
           "average_heartrate": "DOUBLE", "max_heartrate": "DOUBLE", "average_cadence": "DOUBLE"}')),
       fetched_at, json_keys(split) AS supplied
FROM activity_deliveries, unnest(doc -> '$.splits_metric[*]') WITH ORDINALITY AS splits (split, element_no)
WHERE activity_id IS NOT NULL AND lap_index IS NOT NULL
