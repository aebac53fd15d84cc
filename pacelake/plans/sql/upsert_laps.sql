-- Stored rows count as the oldest change, and each column takes the value of the last change that sets it.
-- uses: delivered_laps
SELECT activity_id, lap_index,
       arg_max_null(COLUMNS('distance|_time|average_|max_'),
                    if(turn = 0 OR list_contains(supplied, alias(COLUMNS('distance|_time|average_|max_'))),
                       turn, NULL))
FROM (
    SELECT *, 0 AS turn FROM raw_laps
    UNION ALL BY NAME
    SELECT * REPLACE (flatten(list(supplied) OVER (PARTITION BY delivery_id)) AS supplied),
           row_number() OVER (ORDER BY fetched_at, delivery_id, element_no) AS turn
    FROM delivered_laps
)
GROUP BY activity_id, lap_index
