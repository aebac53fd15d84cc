-- uses: stored_activities
WITH latest AS (
    SELECT DISTINCT ON (activity_id) * REPLACE (start_date AT TIME ZONE 'UTC' AS start_date)
    FROM activity_edits
    ORDER BY ingested_at DESC, edit_id DESC
), runs AS (
    SELECT is_final, activity_id, athlete_id, start_date::DATE AS run_day, distance
    FROM (
        SELECT * EXCLUDE (ingested_at), false AS is_final FROM stored_activities
        UNION ALL BY NAME
        SELECT * EXCLUDE (ingested_at), true AS is_final FROM stored_activities ANTI JOIN latest USING (activity_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (ingested_at), true AS is_final FROM latest
    )
    WHERE sport_type IN ('Run', 'TrailRun') AND distance > 0 AND moving_time > 0
      AND COLUMNS(['average_heartrate', 'average_cadence', 'gear_id']) IS NOT NULL
), changes AS (
    SELECT DISTINCT athlete_id, run_day AS date_day, true AS has_changed
    FROM runs
    WHERE run_day >= '2026-04-01'
    GROUP BY activity_id, athlete_id, run_day, distance
    HAVING count(*) = 1
), days AS (
    SELECT athlete_id, bool_or(NOT is_final) AS was_there, bool_or(is_final) AS is_there,
           unnest(generate_series(DATE '2026-04-01', DATE '2027-05-19', INTERVAL 1 DAY))::DATE AS date_day
    FROM runs
    GROUP BY athlete_id
), distances AS (
    SELECT athlete_id, run_day AS date_day, sum(distance / 1000) AS km FROM runs WHERE is_final GROUP BY ALL
)
SELECT *, round(ctl - atl, 9) AS tsb
FROM (
    SELECT athlete_id, date_day,
           CASE WHEN NOT is_there THEN 'delete' WHEN NOT was_there THEN 'insert'
                WHEN bool_or(has_changed) OVER (by_day ROWS 41 PRECEDING) THEN 'update' ELSE 'keep' END AS action,
           if(is_there, coalesce(km, 0), NULL) AS daily_distance,
           avg(daily_distance) OVER (by_day ROWS 41 PRECEDING) AS ctl,
           avg(daily_distance) OVER (by_day ROWS 6 PRECEDING) AS atl
    FROM days
    LEFT JOIN distances USING (athlete_id, date_day)
    LEFT JOIN changes USING (athlete_id, date_day)
    WINDOW by_day AS (PARTITION BY athlete_id ORDER BY date_day)
)
