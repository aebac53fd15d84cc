-- The date presets and their lengths in days, as of 2027-05-19.
SELECT preset, days, DATE '2027-05-20' - days AS first_day, DATE '2027-05-19' AS last_day
FROM (VALUES ('7 days', 7), ('30 days', 30), ('3 months', 90), ('6 months', 180),
             ('YTD', dayofyear(DATE '2027-05-19')::INT), ('1 year', 365)) AS lengths (preset, days)
