SELECT activity_id, lap_index, distance / 1000 AS lap_distance_km, elapsed_time, moving_time,
       if(distance > 0, moving_time / 60 / lap_distance_km, NULL) AS pace_min_per_km,
       average_heartrate, max_heartrate, average_cadence
FROM raw_laps
