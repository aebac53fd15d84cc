-- uses: fct_activities, dim_gear
WITH used AS (
    SELECT athlete_id, gear_name, date_trunc('week', date_day)::DATE AS week_start, sum(distance_km) AS km
    FROM fct_activities
    WHERE gear_name IS NOT NULL AND date_day BETWEEN DATE '2026-05-20' AND DATE '2027-05-19'
    GROUP BY ALL
), grid AS (
    SELECT own.athlete_id, own.gear_name, other.week_start,
           max(if(own.week_start = other.week_start, own.km, 0)) AS distance_km
    FROM used AS own
    JOIN used AS other ON own.athlete_id = other.athlete_id AND own.week_start <= other.week_start
    GROUP BY ALL
)
SELECT *, CASE
    WHEN (distance_km = 0 AND prev_distance_km > 0) IS NOT TRUE THEN ''
    WHEN EXISTS (FROM dim_gear WHERE dim_gear.athlete_id = weekly.athlete_id AND name = gear_name
                                 AND retired AND cumulative_distance_km > 0) THEN 'retired'
    ELSE 'benched' END AS note
FROM (
    SELECT *, lag(distance_km) OVER (PARTITION BY athlete_id, gear_name ORDER BY week_start) AS prev_distance_km
    FROM grid
) AS weekly
