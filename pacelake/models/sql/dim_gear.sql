-- uses: stg_activities
SELECT gear_id, athlete_id, name, brand_name, model_name,
       (SELECT coalesce(sum(distance_km), 0) FROM stg_activities AS run WHERE run.gear_id = raw_gear.gear_id)
           AS cumulative_distance_km,
       retired
FROM raw_gear
