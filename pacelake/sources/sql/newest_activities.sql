-- uses: land_activities
SELECT *
FROM land_activities
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY start_date DESC NULLS LAST, activity_id DESC) <= 5
