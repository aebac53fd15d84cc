WITH samples AS (
    SELECT activity_id, time_offset::BIGINT AS second, coalesce(NOT isnan(heartrate), false) AS has_heartrate,
           NOT isnan(latitude + longitude) AS has_position, second - lag(time_offset) OVER in_time AS gap,
           count(*) FILTER (NOT isnan(heartrate)) OVER in_time AS readings_so_far
    FROM raw_streams
    WINDOW in_time AS (PARTITION BY activity_id ORDER BY time_offset)
)
SELECT activity_id, count(*) AS sample_count, max(second) - min(second) AS span_seconds,
       max(gap) AS longest_gap_seconds, count(*) FILTER (has_heartrate) AS heartrate_samples,
       count(*) FILTER (has_position) AS position_samples,
       count(DISTINCT readings_so_far) FILTER (NOT has_heartrate) AS dropout_count,
       max(missed) AS longest_dropout_samples
FROM (
    SELECT *, count(*) FILTER (NOT has_heartrate) OVER (PARTITION BY activity_id, readings_so_far) AS missed
    FROM samples
)
GROUP BY activity_id
