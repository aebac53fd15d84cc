-- uses: training_load
SELECT athlete_id, date_day, daily_distance AS distance_km, atl AS rolling_7d
FROM training_load
WHERE date_day >= DATE '2027-04-20'
