-- uses: fct_daily_training_log
SELECT *, round(ctl - atl, 9) AS tsb
FROM (
    SELECT today.athlete_id, today.date_day, today.total_distance_km AS daily_distance,
           avg(past.total_distance_km) AS ctl,
           avg(past.total_distance_km) FILTER (past.date_day > today.date_day - 7) AS atl
    FROM fct_daily_training_log AS today
    JOIN fct_daily_training_log AS past
        ON past.athlete_id = today.athlete_id AND past.date_day BETWEEN today.date_day - 41 AND today.date_day
    GROUP BY ALL
)
