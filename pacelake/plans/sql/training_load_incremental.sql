-- uses: training_load
SELECT *
FROM (
    SELECT athlete_id, date_day,
           CASE
               WHEN date_day > '2027-05-12'
                   OR athlete_id NOT IN (SELECT athlete_id FROM run_facts WHERE ingested_at < '2027-05-13 12:00')
                   THEN 'insert'
               WHEN EXISTS (FROM run_facts AS run
                            WHERE run.athlete_id = final.athlete_id AND ingested_at >= '2027-05-13 12:00'
                              AND run.date_day >= '2026-04-01' AND final.date_day - run.date_day BETWEEN 0 AND 41)
                   THEN 'update'
           END AS action,
           daily_distance, ctl, atl, tsb
    FROM training_load AS final
)
WHERE action IS NOT NULL
