-- uses: delivered_samples
SELECT activity_id, time_offset, if(len(latlng) = 2, latlng[1], NULL) AS latitude,
       if(len(latlng) = 2, latlng[2], NULL) AS longitude, velocity
FROM delivered_samples
WHERE list_contains(supplied, 'latlng')
QUALIFY rank() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
    AND sample_no = max(sample_no) OVER (PARTITION BY delivery_id, time_offset)
