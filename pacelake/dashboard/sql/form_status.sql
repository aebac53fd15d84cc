-- uses: preset_ramps, latest_form
SELECT athlete_id, preset, today.tsb, tsb_status, earlier.tsb AS tsb_before, today.ramp_rate,
       if(preset = '7 days', 0, earlier.ramp_rate) AS ramp_before, today.ramp_status
FROM preset_ramps AS today
JOIN preset_ramps AS earlier USING (athlete_id, preset)
JOIN latest_form USING (athlete_id)
WHERE today.days_back = 0 AND earlier.days_back = if(preset = '7 days', 6, 7)
