-- uses: run_facts, presets
WITH sides AS (
    SELECT preset, 'current' AS side, first_day, last_day FROM presets
    UNION ALL
    SELECT preset, 'previous', first_day - days, first_day - 1 FROM presets
), figures AS (
    SELECT athletes.athlete_id, preset, side, count(activity_id)::DOUBLE AS runs,
           coalesce(sum(distance_km), 0) AS distance, coalesce(sum(moving_time / 3600), 0) AS duration,
           coalesce(sum(elevation_m::DECIMAL(38, 9))::DOUBLE, 0) AS elevation, avg(avg_pace_min_per_km) AS pace
    FROM (SELECT DISTINCT athlete_id FROM run_facts) AS athletes
    JOIN sides ON true
    LEFT JOIN run_facts AS run
        ON run.athlete_id = athletes.athlete_id AND sport_type = 'Run' AND date_day BETWEEN first_day AND last_day
    GROUP BY ALL
), compared AS (
    SELECT athlete_id, preset, metric, max(figure) FILTER (side = 'current') AS current_value,
           max(figure) FILTER (side = 'previous') AS previous_value
    FROM figures UNPIVOT INCLUDE NULLS (figure FOR metric IN (runs, distance, duration, elevation, pace))
    GROUP BY ALL
)
SELECT *, round(if(metric = 'pace', previous_value - current_value,
                   (current_value - previous_value) / nullif(previous_value, 0) * 100), 9) AS delta
FROM compared
