-- uses: road_runs
SELECT athlete_id, count(*) AS total_runs, sum(distance_km) AS total_distance_km,
       sum(moving_time / 3600) AS total_hours, sum(elevation_m) AS total_elevation_m
FROM road_runs
GROUP BY athlete_id
