-- By definition: all links, followed as far as they lead.
WITH RECURSIVE uploads AS (
    SELECT activity_id, athlete_id, epoch_us(start_date) AS micros, round(distance * 10) AS length
    FROM raw_activities
    WHERE start_date IS NOT NULL AND distance > 0
), links AS (
    SELECT one.activity_id, other.activity_id AS other_id
    FROM uploads AS one
    JOIN uploads AS other USING (athlete_id)
    WHERE abs(one.micros - other.micros) <= 120000000
      AND 100 * least(one.length, other.length) >= 95 * greatest(one.length, other.length)
), chains AS (
    FROM links
    UNION
    SELECT chains.activity_id, links.other_id FROM chains JOIN links ON chains.other_id = links.activity_id
)
SELECT activity_id, athlete_id, min(other_id) AS group_id, count(*) AS group_size,
       activity_id <> min(other_id) AS is_duplicate
FROM chains
JOIN uploads USING (activity_id)
GROUP BY activity_id, athlete_id
HAVING count(*) > 1
