-- uses: stg_activities
SELECT athlete_id, count(*) AS run_count, round(regr_slope(heartrate, pace), 9) AS slope,
       round(regr_intercept(heartrate, pace), 9) AS intercept,
       if(count(DISTINCT heartrate) > 1, round(corr(heartrate, pace), 9), NULL) AS correlation
FROM (SELECT *, average_heartrate AS heartrate, avg_pace_min_per_km AS pace FROM stg_activities)
WHERE sport_type = 'Run' AND pace BETWEEN 2 AND 30
GROUP BY athlete_id
HAVING run_count >= 5 AND max(pace) - min(pace) > 0.001
