-- uses: land_activities, stored_activities
SELECT DISTINCT ON (activity_id)
       activity_id, inserted, athlete_id, name, sport_type, start_date, distance, moving_time, ingested_at
FROM (SELECT *, false AS inserted FROM stored_activities UNION ALL SELECT *, true FROM land_activities)
WHERE activity_id IN (
    SELECT activity_id FROM land_activities WHERE start_date > '2026-04-01' AND start_date < '2027-05-20'
)
ORDER BY inserted
