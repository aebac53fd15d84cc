-- uses: backfilled_activities, land_gear, land_laps, land_streams
SELECT activity_id, athlete_id, name, sport_type, start_date, distance, moving_time, gear_id, ingested_at,
       (SELECT last(land_gear.name ORDER BY land_gear.fetched_at, delivery_id)
        FROM land_gear
        JOIN gear_deliveries USING (delivery_id)
        WHERE land_gear.gear_id = loaded.gear_id AND json_exists(doc, 'name')) AS gear_name,
       (SELECT count(DISTINCT lap_index) FROM land_laps WHERE activity_id = loaded.activity_id) AS lap_count,
       (SELECT count(DISTINCT time_offset) FROM land_streams WHERE activity_id = loaded.activity_id) AS sample_count
FROM backfilled_activities AS loaded
