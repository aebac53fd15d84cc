-- By definition, over all pairs of a run's samples.
-- uses: stg_activities
WITH samples AS (
    SELECT activity_id, athlete_id, time_offset, round(distance * 10) AS reached
    FROM raw_streams
    JOIN stg_activities USING (activity_id)
    WHERE NOT isnan(distance)
), fastest AS (
    SELECT earlier.activity_id, target_m, earlier.athlete_id,
           min([later.time_offset::BIGINT - earlier.time_offset, earlier.time_offset]) AS best
    FROM (SELECT *, unnest([1000, 5000, 10000]) AS target_m FROM samples) AS earlier
    JOIN samples AS later ON later.activity_id = earlier.activity_id AND later.time_offset > earlier.time_offset
    WHERE later.reached - earlier.reached >= 10 * target_m
    GROUP BY ALL
)
SELECT activity_id, target_m, athlete_id, best[1] AS best_seconds, best[2]::INT AS start_offset,
       rank() OVER (PARTITION BY athlete_id, target_m ORDER BY best[1]) = 1 AS is_record
FROM fastest
