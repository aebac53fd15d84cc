-- Stored rows count as the oldest change, and each column takes the value of the last change that sets it.
-- uses: delivered_activities, stored_activities
SELECT activity_id, arg_max(athlete_id, turn) AS athlete_id,
       arg_max_null(COLUMNS(* EXCLUDE (activity_id, athlete_id, ingested_at, supplied, turn)),
                    if(turn = 0 OR list_contains(supplied, alias(
                        COLUMNS(* EXCLUDE (activity_id, athlete_id, ingested_at, supplied, turn)))), turn, NULL)),
       arg_max(ingested_at, turn) AS ingested_at
FROM (
    SELECT *, 0 AS turn FROM stored_activities
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id, sync_id) REPLACE (flatten(list(supplied) OVER (PARTITION BY sync_id)) AS supplied),
           row_number() OVER (ORDER BY ingested_at, delivery_id) AS turn
    FROM delivered_activities
)
GROUP BY activity_id
