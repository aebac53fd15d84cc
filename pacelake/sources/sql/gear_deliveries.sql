-- Each gear delivery once. `doc` is null unless its body is an object, `gear_id` unless it is usable.
SELECT DISTINCT sync_id, delivery_id, athlete_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS doc,
       nullif(doc ->> 'id', '') AS gear_id
FROM gear_payloads
