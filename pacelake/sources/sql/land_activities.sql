-- uses: delivered_activities
SELECT * EXCLUDE (delivery_id, sync_id, supplied)
FROM delivered_activities
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY ingested_at DESC, delivery_id DESC) = 1
