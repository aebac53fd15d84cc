-- The activity table after merging all deliveries into an empty one.
-- uses: delivered_activities
SELECT activity_id, arg_max(athlete_id, turn) AS athlete_id,
       arg_max_null(COLUMNS(* EXCLUDE (activity_id, athlete_id, ingested_at, supplied, turn)),
                    if(list_contains(supplied, alias(
                        COLUMNS(* EXCLUDE (activity_id, athlete_id, ingested_at, supplied, turn)))), turn, NULL)),
       max(ingested_at) AS ingested_at
FROM (
    SELECT * EXCLUDE (delivery_id, sync_id) REPLACE (flatten(list(supplied) OVER (PARTITION BY sync_id)) AS supplied),
           row_number() OVER (ORDER BY ingested_at, delivery_id) AS turn
    FROM delivered_activities
)
GROUP BY activity_id
