-- uses: delivered_samples
SELECT activity_id, time_offset,
       arg_max_null(COLUMNS('heartrate|cadence|altitude|distance'),
                    if(list_contains(supplied, alias(COLUMNS('heartrate|cadence|altitude|distance'))), turn, NULL)),
       max(fetched_at) AS ingested_at
FROM (SELECT *, row_number() OVER (ORDER BY fetched_at, delivery_id, sample_no) AS turn FROM delivered_samples)
GROUP BY activity_id, time_offset
