SELECT athlete_id,
       CASE WHEN coalesce(sport_type, '') NOT IN ('Run', 'TrailRun') THEN 'not_a_run'
            WHEN average_heartrate IS NULL THEN 'no_heartrate'
            WHEN gear_id IS NULL THEN 'no_gear'
            WHEN coalesce(distance, 0) <= 0 THEN 'no_distance'
            WHEN coalesce(moving_time, 0) <= 0 THEN 'no_moving_time'
            WHEN average_cadence IS NULL THEN 'no_cadence'
            ELSE 'valid' END AS outcome,
       count(*) AS activity_count, count(*) / sum(count(*)) OVER (PARTITION BY athlete_id) AS share
FROM raw_activities
GROUP BY athlete_id, outcome
