-- A day's load doesn't depend on later days, so the earlier build is the later one cut short.
-- uses: training_load
SELECT as_of, form.athlete_id, load_days, tsb, count(activity_id) AS run_count,
       coalesce(sum(distance_km), 0) AS distance_km, coalesce(sum(laps), 0)::BIGINT AS lap_count,
       avg(avg_pace_min_per_km) AS avg_pace
FROM (
    SELECT date_day AS as_of, athlete_id, count(*) OVER (PARTITION BY athlete_id ORDER BY date_day) AS load_days, tsb
    FROM training_load
    QUALIFY date_day IN ('2027-05-12', '2027-05-19')
) AS form
LEFT JOIN run_facts AS run
    ON run.athlete_id = form.athlete_id AND as_of - date_day BETWEEN 0 AND 29
    AND sport_type = 'Run' AND workout_type IN ('Tempo', 'Intervals', 'Race')
LEFT JOIN (SELECT activity_id, count(*) AS laps FROM raw_laps GROUP BY activity_id) USING (activity_id)
GROUP BY ALL
