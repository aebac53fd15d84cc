-- The samples with a real position.
SELECT *
FROM raw_streams
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
