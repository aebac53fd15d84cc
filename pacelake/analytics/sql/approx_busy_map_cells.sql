-- uses: gps_fixes
SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x, count(*) AS sample_count,
       sum(count(*)) OVER ()::BIGINT AS total_samples
FROM gps_fixes
GROUP BY cell_y, cell_x
QUALIFY 500 * sample_count >= total_samples
