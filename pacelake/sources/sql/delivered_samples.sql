-- The samples of usable sensor deliveries. `supplied` lists the delivery's series.
-- uses: sensor_deliveries
SELECT delivery_id, generate_subscripts(doc -> '$.time.data[*]', 1)::INT AS sample_no, activity_id,
       unnest((doc -> '$.time.data')::INT[]) AS time_offset,
       unnest((doc -> '$.heartrate.data')::DOUBLE[]) AS heartrate,
       unnest((doc -> '$.cadence.data')::DOUBLE[]) AS cadence,
       unnest((doc -> '$.altitude.data')::DOUBLE[]) AS altitude,
       unnest((doc -> '$.distance.data')::DOUBLE[]) AS distance,
       unnest((doc -> '$.velocity_smooth.data')::DOUBLE[]) AS velocity,
       unnest((doc -> '$.latlng.data')::DOUBLE[][]) AS latlng,
       fetched_at, json_keys(doc) AS supplied
FROM sensor_deliveries
WHERE NOT is_ragged AND json_exists(doc, 'time')
