-- uses: gps_fixes
SELECT activity_id, count(*) AS point_count,
       coalesce(sum(2 * 6371 * asin(least(sqrt(haversine), 1))) FILTER (haversine IS NOT NULL), 0) AS track_km,
       coalesce(sum(rise) FILTER (rise > 0 AND NOT isnan(rise)), 0) AS climb_m,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM (
    SELECT *, altitude - lag(altitude) OVER in_time AS rise,
           sin(radians(latitude - lag(latitude) OVER in_time) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER in_time))
               * sin(radians(longitude - lag(longitude) OVER in_time) / 2) ** 2 AS haversine
    FROM gps_fixes
    WINDOW in_time AS (PARTITION BY activity_id ORDER BY time_offset)
)
GROUP BY activity_id
