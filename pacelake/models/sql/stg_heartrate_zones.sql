SELECT later.activity_id, zone, sum(later.time_offset::BIGINT - earlier.time_offset)::BIGINT AS seconds_in_zone
FROM raw_streams AS later
ASOF JOIN (FROM raw_streams WHERE heartrate IS NOT NULL) AS earlier
    ON later.activity_id = earlier.activity_id AND later.time_offset > earlier.time_offset
JOIN hr_zones ON later.heartrate BETWEEN min_hr AND max_hr
GROUP BY ALL
