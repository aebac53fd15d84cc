-- Stored rows count as the oldest change, and each column takes the value of the last change that sets it.
-- uses: delivered_samples, stored_samples
SELECT activity_id, time_offset,
       arg_max_null(COLUMNS('heartrate|cadence|altitude|distance'),
                    if(turn = 0 OR list_contains(supplied, alias(COLUMNS('heartrate|cadence|altitude|distance'))),
                       turn, NULL)),
       any_value(COLUMNS('latitude|longitude|velocity')), arg_max(COLUMNS('source|ingested_at'), turn)
FROM (
    SELECT *, 0 AS turn FROM stored_samples
    UNION ALL BY NAME
    SELECT * EXCLUDE (velocity), 'api' AS source, fetched_at AS ingested_at,
           row_number() OVER (ORDER BY fetched_at, delivery_id, sample_no) AS turn
    FROM delivered_samples
)
GROUP BY activity_id, time_offset
