-- uses: stored_activities
SELECT activity_id, athlete_id, name, sport_type,
       coalesce((
           SELECT arg_min(label, precedence)
           -- The words that mark each workout type, in order of precedence.
           FROM (VALUES (1, 'tempo', 'Tempo'), (2, 'interval', 'Intervals'), (2, 'workout', 'Intervals'),
                        (3, 'long', 'Long Run'), (4, 'easy', 'Easy'), (4, 'recovery', 'Easy'),
                        (5, 'race', 'Race')) AS words (precedence, word, label)
           WHERE contains(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), word)
       ), 'Base Run') AS workout_type,
       start_date, distance / 1000 AS distance_km, moving_time, elapsed_time,
       total_elevation_gain AS elevation_m, moving_time / 60 / distance_km AS avg_pace_min_per_km,
       average_heartrate, max_heartrate, 2 * average_cadence AS average_cadence, calories, gear_id,
       start_latlng, map_polyline, source, ingested_at
FROM stored_activities
WHERE sport_type IN ('Run', 'TrailRun') AND distance > 0 AND moving_time > 0
  AND COLUMNS(['average_heartrate', 'average_cadence', 'gear_id']) IS NOT NULL
