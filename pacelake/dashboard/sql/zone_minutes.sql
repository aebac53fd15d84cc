-- uses: hr_zone_distribution, presets
SELECT athlete_id, preset, zone, sum(total_minutes_in_zone) AS total_minutes
FROM hr_zone_distribution
JOIN presets ON date_day BETWEEN first_day AND last_day
GROUP BY ALL
