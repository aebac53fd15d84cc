-- Each sensor delivery once. `doc` is null unless its body is an object.
SELECT DISTINCT delivery_id, athlete_id, activity_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS doc,
       list_unique(json_array_length(doc, '$.*.data')) > 1 AS is_ragged
FROM stream_payloads
