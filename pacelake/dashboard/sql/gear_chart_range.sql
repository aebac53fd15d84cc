-- uses: gear_wear
SELECT athlete_id, greatest(105, max(percent_used) + 40) AS percent_max
FROM gear_wear
GROUP BY athlete_id
