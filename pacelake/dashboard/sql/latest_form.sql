-- uses: training_load
SELECT athlete_id, date_day, tsb,
       CASE WHEN tsb > 10 THEN 'Detraining' WHEN tsb > 3 THEN 'Fresh' WHEN tsb >= -4 THEN 'Optimal'
            WHEN tsb >= -10 THEN 'Heavy' ELSE 'Overreaching' END AS tsb_status
FROM training_load
QUALIFY date_day = max(date_day) OVER (PARTITION BY athlete_id)
