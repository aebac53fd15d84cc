-- uses: run_facts, stg_heartrate_zones
SELECT athlete_id, date_day, zone, sum(seconds_in_zone)::BIGINT AS total_seconds_in_zone,
       sum(seconds_in_zone) / 60 AS total_minutes_in_zone
FROM run_facts
JOIN stg_heartrate_zones USING (activity_id)
GROUP BY ALL
