-- uses: pace_trend, presets
SELECT * EXCLUDE (week_start_date) RENAME (avg_pace_min_per_km AS weekly_pace)
FROM (
    SELECT athlete_id, preset, week_start_date AS point_date, week_start_date
    FROM pace_trend
    JOIN presets ON week_start_date BETWEEN first_day AND last_day
    WHERE preset <> '7 days'
    UNION ALL
    SELECT athlete_id, '7 days', date_day, date_trunc('week', date_day)::DATE
    FROM fct_daily_training_log
    WHERE date_day >= DATE '2027-05-13'
)
LEFT JOIN pace_trend USING (athlete_id, week_start_date)
