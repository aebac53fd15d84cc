-- uses: newest_activities, land_laps, land_streams, land_gear, stored_activities
WITH merged AS (
    SELECT activity_id, arg_max(athlete_id, turn) AS athlete_id,
           arg_max_null(COLUMNS('name|start_date|distance|gear_id'),
                        if(turn = 0 OR list_contains(supplied, alias(COLUMNS('name|start_date|distance|gear_id'))),
                           turn, NULL)),
           if(min(turn) = 0, 'update', 'insert') AS action
    FROM (
        SELECT *, 0 AS turn FROM stored_activities SEMI JOIN newest_activities USING (activity_id)
        UNION ALL BY NAME
        SELECT * REPLACE (flatten(list(supplied) OVER (PARTITION BY sync_id)) AS supplied),
               row_number() OVER (ORDER BY ingested_at, delivery_id) AS turn
        FROM delivered_activities SEMI JOIN newest_activities USING (activity_id)
    )
    GROUP BY activity_id
), gear_names AS (
    SELECT gear_id, name, 0 AS turn FROM raw_gear
    UNION ALL
    SELECT gear_id, name, row_number() OVER (ORDER BY fetched_at, delivery_id)
    FROM land_gear SEMI JOIN newest_activities USING (gear_id)
    WHERE delivery_id IN (SELECT delivery_id FROM gear_deliveries WHERE json_exists(doc, 'name'))
), laps AS (
    SELECT activity_id, lap_index FROM raw_laps UNION SELECT activity_id, lap_index FROM land_laps
), samples AS (
    SELECT activity_id, time_offset FROM raw_streams UNION SELECT activity_id, time_offset FROM land_streams
)
SELECT *, (SELECT arg_max_null(name, turn) FROM gear_names WHERE gear_id = merged.gear_id) AS gear_name,
       (SELECT count(*) FROM laps WHERE activity_id = merged.activity_id) AS lap_count,
       (SELECT count(*) FROM samples WHERE activity_id = merged.activity_id) AS sample_count
FROM merged
