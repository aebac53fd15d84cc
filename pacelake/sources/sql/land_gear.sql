-- uses: gear_deliveries
SELECT sync_id, gear_id, delivery_id, athlete_id, fetched_at, doc ->> 'name' AS name,
       doc ->> 'brand_name' AS brand_name, doc ->> 'model_name' AS model_name,
       (doc ->> 'distance')::DOUBLE AS distance, (doc ->> 'retired')::BOOLEAN AS retired
FROM gear_deliveries
WHERE gear_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sync_id, gear_id ORDER BY fetched_at, delivery_id) = 1
