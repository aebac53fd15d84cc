-- The daily load of every preset, with the ramp as far as the preset's own days can tell it.
-- uses: training_load, presets
SELECT *, round(rise, 9) AS ramp_rate,
       CASE WHEN ramp_rate IS NULL THEN 'No data' WHEN ramp_rate < 0 THEN 'Detraining'
            WHEN ramp_rate <= 3 THEN 'Conservative' WHEN ramp_rate <= 5 THEN 'Optimal build'
            WHEN ramp_rate <= 8 THEN 'Aggressive' ELSE 'High risk' END AS ramp_status
FROM (
    SELECT training_load.*, preset, last_day - date_day AS days_back,
           ctl - lag(ctl, 7) OVER (PARTITION BY athlete_id, preset ORDER BY date_day) AS rise
    FROM training_load
    JOIN presets ON date_day BETWEEN first_day AND last_day
)
