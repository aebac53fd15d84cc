-- uses: ramp_rate
SELECT athlete_id, min(date_day) AS start_date, coalesce(next_safe_day, DATE '2027-05-19') AS end_date,
       next_safe_day IS NULL AS is_open, count(*)::INT AS risk_days, max(ramp_rate) AS peak_ramp
FROM (
    SELECT *, min(date_day) FILTER (ramp_rate <= 8)
                  OVER (PARTITION BY athlete_id ORDER BY date_day DESC) AS next_safe_day
    FROM ramp_rate
)
WHERE ramp_rate > 8
GROUP BY athlete_id, next_safe_day
