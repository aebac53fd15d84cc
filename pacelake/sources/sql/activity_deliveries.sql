-- Each activity delivery once. `doc` is null unless its body is an object, `activity_id` unless it is accepted.
SELECT DISTINCT delivery_id, sync_id, athlete_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS doc,
       nullif(if(json_exists(doc, 'id'), doc ->> 'id', doc ->> 'activity_id')::BIGINT, 0) AS activity_id
FROM activity_payloads
