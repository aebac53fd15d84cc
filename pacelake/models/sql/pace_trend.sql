-- uses: fct_weekly_summary
SELECT athlete_id, week_start_date, avg_pace_min_per_km,
       list_avg(history[-4:]) AS rolling_4w_pace,
       list_avg(history[-8:]) AS rolling_8w_pace,
       list_avg(history[-12:]) AS rolling_12w_pace
FROM (
    SELECT *, list(avg_pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date) AS history
    FROM fct_weekly_summary
)
