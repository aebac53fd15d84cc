WITH numbers AS (
    SELECT activity_id, place,
           list_sum([((ascii(digits[n + 1]) - 63) % 32)::BIGINT << (5 * n)
                     FOR n IN range(len(digits))])::BIGINT AS code,
           if(code % 2 = 0, code // 2, -((code + 1) // 2)) AS step
    FROM raw_activities,
         unnest(regexp_extract_all(map_polyline, '[_-~]*[?-^]')) WITH ORDINALITY AS parts (digits, place)
    WHERE regexp_full_match(map_polyline, '(([_-~]{0,6}[?-^]){2})+')
)
SELECT activity_id, (place // 2)::INT AS point_no,
       sum(step) FILTER (place % 2 = 1) OVER so_far / 100000 AS latitude,
       sum(step) FILTER (place % 2 = 0) OVER so_far / 100000 AS longitude
FROM numbers
WINDOW so_far AS (PARTITION BY activity_id ORDER BY place)
QUALIFY place % 2 = 0
