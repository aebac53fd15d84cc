-- Stored rows count as the oldest change, and each column takes the value of the last change that sets it.
-- uses: land_gear
SELECT gear_id, arg_max(athlete_id, turn) AS athlete_id,
       arg_max_null(COLUMNS('name|distance|retired'),
                    if(turn = 0 OR json_exists(doc, alias(COLUMNS('name|distance|retired'))), turn, NULL))
FROM (
    SELECT *, 0 AS turn FROM raw_gear
    UNION ALL BY NAME
    SELECT land_gear.*, doc, row_number() OVER (ORDER BY land_gear.fetched_at, delivery_id) AS turn
    FROM land_gear
    JOIN gear_deliveries USING (delivery_id)
)
GROUP BY gear_id
