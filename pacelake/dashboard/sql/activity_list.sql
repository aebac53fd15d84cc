-- uses: fct_activities
SELECT activity_id, athlete_id,
       row_number() OVER (PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC)::INT AS list_no,
       date_day, name, workout_type, distance_km, moving_time_min,
       printf('%d:%02d', floor(pace)::BIGINT, floor((pace - floor(pace)) * 60)::INT) AS pace_text,
       elevation_m, average_heartrate, gear_name,
       date_day || ' - ' || coalesce(name, 'None') || ' (' || round(distance_km::DECIMAL(38, 9), 1) || 'km)' AS label
FROM (SELECT *, avg_pace_min_per_km AS pace FROM fct_activities)
WHERE sport_type = 'Run' AND date_day BETWEEN DATE '2026-05-20' AND DATE '2027-05-19'
