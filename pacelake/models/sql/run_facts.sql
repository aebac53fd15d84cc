-- uses: stg_activities
SELECT * EXCLUDE (start_latlng, map_polyline), start_date::DATE AS date_day, moving_time / 60 AS moving_time_min
FROM stg_activities
