-- uses: delivered_activities
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, count(*) AS deliveries,
       count(*) - count(landed.activity_id) AS rejected,
       count(landed.activity_id) - count(start_date) AS null_start_date,
       count(landed.activity_id) - count(sport_type) AS null_sport_type,
       count(*) FILTER (
           sport_type IN ('Run', 'TrailRun') AND distance > 0 AND moving_time > 0
           AND average_heartrate IS NOT NULL AND average_cadence IS NOT NULL AND gear_id IS NOT NULL
           AND (moving_time / 60) / (distance / 1000) NOT BETWEEN 2 AND 30
       ) AS bad_pace
FROM activity_deliveries
LEFT JOIN delivered_activities AS landed USING (delivery_id)
GROUP BY ALL
