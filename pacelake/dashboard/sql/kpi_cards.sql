-- uses: kpi_period_compare
SELECT athlete_id, preset, metric,
       CASE metric
           WHEN 'distance' THEN round(exact, 1) || ' km'
           WHEN 'duration' THEN round(exact, 1) || ' hrs'
           WHEN 'runs' THEN format('{:,}', round(exact)::BIGINT)
           WHEN 'elevation' THEN format('{:,} m', round(exact)::BIGINT)
           ELSE printf('%d:%02d', floor(pace)::BIGINT, floor((pace - floor(pace)) * 60)::INT)
       END AS value_text,
       CASE
           WHEN metric <> 'pace' THEN round(delta::DECIMAL(38, 9), 1) || '%'
           WHEN delta = 0 THEN '0:00'
           ELSE printf('%d:%02d %s', floor(gap)::BIGINT, floor((gap - floor(gap)) * 60)::INT,
                       if(delta > 0, 'faster', 'slower'))
       END AS delta_text,
       CASE WHEN delta IS NULL OR delta = 0 OR delta_text = '0.0%' THEN 'flat'
            WHEN delta > 0 THEN 'better' ELSE 'worse' END AS trend
FROM (
    SELECT *, current_value::DECIMAL(38, 9) AS exact, coalesce(current_value, 0) AS pace,
           abs(previous_value - current_value) AS gap
    FROM kpi_period_compare
)
