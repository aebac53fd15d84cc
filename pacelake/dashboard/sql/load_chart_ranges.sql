-- uses: preset_ramps
SELECT athlete_id, preset,
       round(least(min(ctl), min(atl), min(tsb)) - 3, 9) AS load_min,
       round(greatest(max(ctl), max(atl), max(tsb)) + 3, 9) AS load_max,
       round(max(daily_distance) * 1.1, 9) AS distance_max,
       if(preset = '7 days', NULL, round(least(0, 1.1 * min(rise) FILTER (days_back % 7 = 0)), 9)) AS ramp_min,
       if(preset = '7 days', NULL, round(greatest(8, 1.1 * max(rise) FILTER (days_back % 7 = 0)), 9)) AS ramp_max
FROM preset_ramps
GROUP BY athlete_id, preset
