-- uses: fct_weekly_summary
SELECT athlete_id, week_start_date, total_distance_km AS distance_km,
       avg(total_distance_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date ROWS 3 PRECEDING) AS rolling_4w
FROM fct_weekly_summary
QUALIFY week_start_date >= DATE '2026-05-20'
