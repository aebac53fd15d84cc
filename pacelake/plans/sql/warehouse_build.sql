-- uses: stg_gps_points, stg_splits, dim_gear, fct_activities, fct_monthly_volume
-- uses: training_load, pace_trend, hr_zone_distribution
SELECT 'silver' AS layer, 'stg_activities' AS model, count(*) AS row_count, sum(distance_km) AS control_total
FROM stg_activities
UNION ALL SELECT 'silver', 'stg_gps_points', count(*), NULL FROM stg_gps_points
UNION ALL SELECT 'silver', 'stg_heartrate_zones', count(*), sum(seconds_in_zone) FROM stg_heartrate_zones
UNION ALL SELECT 'silver', 'stg_splits', count(*), sum(lap_distance_km) FROM stg_splits
UNION ALL SELECT 'gold', 'dim_date', DATE '2031-01-01' - DATE '2026-04-01', NULL
UNION ALL SELECT 'gold', 'dim_gear', count(*), sum(cumulative_distance_km) FROM dim_gear
UNION ALL SELECT 'gold', 'fct_activities', count(*), sum(distance_km) FROM fct_activities
UNION ALL SELECT 'gold', 'fct_daily_training_log', count(*), sum(total_distance_km) FROM fct_daily_training_log
UNION ALL SELECT 'gold', 'fct_weekly_summary', count(*), sum(total_distance_km) FROM fct_weekly_summary
UNION ALL SELECT 'gold', 'fct_monthly_volume', count(*), sum(total_distance_km) FROM fct_monthly_volume
UNION ALL SELECT 'metrics', 'training_load', count(*), sum(daily_distance) FROM training_load
UNION ALL SELECT 'metrics', 'pace_trend', count(*), NULL FROM pace_trend
UNION ALL SELECT 'metrics', 'hr_zone_distribution', count(*), sum(total_seconds_in_zone) FROM hr_zone_distribution
