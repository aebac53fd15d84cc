-- uses: stg_heartrate_zones
SELECT * FROM stg_heartrate_zones
