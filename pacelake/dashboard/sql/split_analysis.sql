-- uses: stg_splits
SELECT activity_id, lap_index, km AS lap_distance_km, pace AS pace_min_per_km, heartrate AS average_heartrate,
       coalesce(100 * speed / nullif(max(speed) OVER (PARTITION BY activity_id), 0), 0) AS width_pct,
       if(pace >= 0, printf('%d:%02d', floor(pace)::BIGINT, floor((pace - floor(pace)) * 60)::INT), NULL)
           AS pace_text
FROM (
    SELECT activity_id, lap_index, round_even(lap_distance_km * 10, 0) / 10 AS km,
           round_even(pace_min_per_km * 10, 0) / 10 AS pace,
           round_even(average_heartrate * 10, 0) / 10 AS heartrate, if(pace > 0, 1 / pace, 0) AS speed
    FROM stg_splits
)
WHERE km > 0
