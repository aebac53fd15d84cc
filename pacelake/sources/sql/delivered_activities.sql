-- The accepted activity deliveries as bronze rows. `supplied` lists the columns that a body has a key for.
-- uses: activity_deliveries
SELECT activity_id, athlete_id, doc ->> 'name' AS name,
       if(json_exists(doc, 'sport_type'), doc ->> 'sport_type', doc ->> 'type') AS sport_type,
       (doc ->> 'start_date')::TIMESTAMP AS start_date,
       unnest(json_transform(doc, '{
           "distance": "DOUBLE", "moving_time": "INT", "elapsed_time": "INT", "total_elevation_gain": "DOUBLE",
           "average_speed": "DOUBLE", "max_speed": "DOUBLE", "average_heartrate": "DOUBLE",
           "max_heartrate": "DOUBLE", "average_cadence": "DOUBLE", "calories": "DOUBLE", "gear_id": "VARCHAR"}')),
       regexp_replace(regexp_replace(doc ->> 'start_latlng', '\.0\b', '', 'g'), '-0([,\]])', '0\1', 'g')
           AS start_latlng,
       if(json_exists(doc, '$.map.summary_polyline'), doc ->> '$.map.summary_polyline', doc ->> 'map_polyline')
           AS map_polyline,
       if(json_exists(doc, 'source'), doc ->> 'source', 'api') AS source,
       fetched_at AS ingested_at, delivery_id, sync_id,
       json_keys(doc) || ['source'] || if(json_exists(doc, 'type'), ['sport_type'], [])
           || if(json_exists(doc, '$.map.summary_polyline'), ['map_polyline'], []) AS supplied
FROM activity_deliveries
WHERE activity_id IS NOT NULL
