-- uses: activity_heatmap
WITH cells AS (
    SELECT *, (dense_rank() OVER (ORDER BY label_start) - 1)::INT AS week_index
    FROM (
        SELECT *, strftime(date_day, '%Y-W%V') AS week_label,
               min(date_day) OVER (PARTITION BY week_label) AS label_start
        FROM activity_heatmap
    )
), month_spans AS (
    SELECT strftime(date_day, '%b %Y') AS month_name, min(week_index) AS low, max(week_index) AS high
    FROM cells
    GROUP BY ALL
), grid AS (
    PIVOT (SELECT *, lower(strftime(date_day, '%a')) AS weekday FROM cells)
    ON weekday IN ('mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun')
    USING max(distance_km)
    GROUP BY athlete_id, week_label, week_index
)
SELECT *, (SELECT month_name FROM month_spans WHERE (low + high) // 2 = week_index) AS month_label,
       week_index IN (SELECT low FROM month_spans WHERE low > 0) AS starts_month,
       week_index > max(week_index) OVER () - 16 AS is_visible
FROM grid
