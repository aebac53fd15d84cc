-- uses: dim_gear
SELECT * REPLACE (round(cumulative_distance_km, 9) AS cumulative_distance_km),
       round(cumulative_distance_km / 7, 9) AS percent_used,
       CASE WHEN percent_used >= 100 THEN 'replace' WHEN percent_used >= 70 THEN 'warning' ELSE 'ok' END
           AS wear_band,
       round(cumulative_distance_km::DECIMAL(38, 9), 1) || ' km — ' || round(percent_used)::BIGINT || '% used'
           AS label
FROM dim_gear
WHERE gear_id IN (SELECT gear_id FROM stg_activities)
