-- uses: presets, distance_trend_daily, distance_trend_weekly, activity_heatmap, pace_trend_by_range, zone_minutes
-- uses: cadence_by_workout, activity_list, split_analysis
WITH dated (athlete_id, preset, panel, shape, item, value) AS (
    SELECT athlete_id, preset, 'distance', 'daily', date_day, rolling_7d
    FROM distance_trend_daily JOIN presets ON date_day >= first_day AND days <= 32
    UNION ALL
    SELECT athlete_id, preset, 'distance', 'weekly', week_start_date, rolling_4w
    FROM distance_trend_weekly JOIN presets ON week_start_date >= first_day AND days > 32
    UNION ALL
    SELECT athlete_id, preset, 'heatmap', if(days <= 8, 'strip', 'calendar'), date_day, distance_km
    FROM activity_heatmap JOIN presets ON date_day >= first_day
    UNION ALL
    SELECT athlete_id, preset, 'pace', if(days <= 8, 'daily', 'weekly'), point_date, weekly_pace
    FROM pace_trend_by_range JOIN presets USING (preset)
), items (athlete_id, preset, panel, shape, item, value, place) AS (
    SELECT athlete_id, preset, panel, shape, item::VARCHAR, value, item - DATE '2000-01-01' FROM dated
    UNION ALL
    SELECT athlete_id, preset, 'zones', NULL, zone, total_minutes, rank() OVER (ORDER BY zone DESC) FROM zone_minutes
    UNION ALL
    SELECT athlete_id, preset, 'cadence', NULL, workout_type, avg_cadence,
           rank() OVER (ORDER BY round(avg_cadence, 9) DESC, workout_type)
    FROM cadence_by_workout
    UNION ALL
    SELECT athlete_id, preset, 'activities', NULL, activity_id::VARCHAR, distance_km, list_no
    FROM activity_list JOIN presets ON date_day >= first_day
    UNION ALL
    SELECT athlete_id, preset, 'splits', NULL, lap_index::VARCHAR, pace_min_per_km, lap_index
    FROM activity_list JOIN presets ON date_day >= first_day AND list_no = 1 JOIN split_analysis USING (activity_id)
)
SELECT athlete_id, preset, panel,
       row_number() OVER (PARTITION BY athlete_id, preset, panel ORDER BY place)::INT AS position, shape, item, value
FROM items
