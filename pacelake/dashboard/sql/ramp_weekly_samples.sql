-- uses: preset_ramps
SELECT athlete_id, date_day, row_number() OVER (PARTITION BY athlete_id ORDER BY date_day)::INT AS point_no, ramp_rate
FROM preset_ramps
WHERE preset = '1 year' AND ramp_rate IS NOT NULL AND days_back % 7 = 0
