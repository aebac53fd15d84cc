WITH checked (table_name, check_name, key_text, is_bad) AS (
    SELECT 'raw_activities', 'duplicate_key', activity_id::VARCHAR AS id, count(*) OVER (PARTITION BY id) > 1
    FROM raw_activities
    UNION ALL
    SELECT 'raw_streams', 'duplicate_key', activity_id || '/' || time_offset AS id, count(*) OVER (PARTITION BY id) > 1
    FROM raw_streams
    UNION ALL
    SELECT 'raw_laps', 'duplicate_key', activity_id || '/' || lap_index AS id, count(*) OVER (PARTITION BY id) > 1
    FROM raw_laps
    UNION ALL
    SELECT 'raw_gear', 'duplicate_key', gear_id, count(*) OVER (PARTITION BY gear_id) > 1
    FROM raw_gear
    UNION ALL
    SELECT 'raw_streams', 'missing_parent', activity_id, activity_id NOT IN (SELECT activity_id FROM raw_activities)
    FROM raw_streams
    UNION ALL
    SELECT 'raw_laps', 'missing_parent', activity_id, activity_id NOT IN (SELECT activity_id FROM raw_activities)
    FROM raw_laps
    UNION ALL
    SELECT 'raw_activities', 'missing_parent', gear_id,
           gear_id IS NOT NULL AND gear_id NOT IN (SELECT gear_id FROM raw_gear)
    FROM raw_activities
)
SELECT table_name, check_name, count(*) AS rows_checked, count(*) FILTER (is_bad) AS bad_rows,
       count(DISTINCT key_text) FILTER (is_bad) AS bad_keys, bad_rows = 0 AS success
FROM checked
GROUP BY table_name, check_name
