-- uses: stg_activities
SELECT bin_start, bin_start + 2 AS bin_end, count(activity_id) AS run_count,
       count(activity_id) / (SELECT count(*) FROM stg_activities) AS share
FROM (
    SELECT 2 * unnest(generate_series(floor(min(average_cadence) / 2)::INT,
                                      floor(max(average_cadence) / 2)::INT))::INT AS bin_start
    FROM stg_activities
)
LEFT JOIN stg_activities ON average_cadence >= bin_start AND average_cadence < bin_start + 2
GROUP BY bin_start
