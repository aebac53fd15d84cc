-- uses: stg_activities
SELECT DISTINCT ON (gear_id, mark_percent)
       gear_id, mark_percent, athlete_id, name AS gear_name, activity_id, reached_at, total_km
FROM (
    SELECT gear_id, activity_id, ingested_at AS reached_at,
           round(sum(distance_km) OVER (PARTITION BY gear_id ORDER BY ingested_at, activity_id), 9) AS total_km
    FROM stg_activities
)
JOIN raw_gear USING (gear_id)
JOIN (VALUES (70, 490), (100, 700)) AS marks (mark_percent, mark_km) ON total_km >= mark_km
ORDER BY reached_at, activity_id
