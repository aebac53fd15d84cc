SELECT file_id, record_no, recorded_at AT TIME ZONE 'UTC' AS recorded_at,
       ((epoch_us(recorded_at) - min(epoch_us(recorded_at)) OVER file) // 1000000)::INT AS time_offset,
       heart_rate AS heartrate, cadence,
       position_lat * if(max(position_lat) OVER file > 200, 180 / 2 ** 31, 1) AS latitude,
       position_long * if(max(position_long) OVER file > 200, 180 / 2 ** 31, 1) AS longitude,
       altitude, speed, distance
FROM (SELECT DISTINCT * FROM fit_records)
WINDOW file AS (PARTITION BY file_id)
