-- The recurrence written out: each earlier day counts with a weight that decays with its age.
-- uses: fct_daily_training_log
SELECT *, round(fitness - fatigue, 9) AS form
FROM (
    SELECT today.athlete_id, today.date_day, today.total_distance_km AS daily_distance,
           sum(past.total_distance_km / 42 * (41 / 42) ** (today.date_day - past.date_day)) AS fitness,
           sum(past.total_distance_km / 7 * (6 / 7) ** (today.date_day - past.date_day)) AS fatigue
    FROM fct_daily_training_log AS today
    JOIN fct_daily_training_log AS past ON past.athlete_id = today.athlete_id AND past.date_day <= today.date_day
    GROUP BY ALL
)
