-- uses: preset_ramps
SELECT * EXCLUDE (preset, days_back, rise) FROM preset_ramps WHERE preset = '1 year'
