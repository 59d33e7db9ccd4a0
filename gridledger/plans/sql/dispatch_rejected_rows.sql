SELECT interval_datetime, duid, region_id, dispatch_mw, availability_mw, fuel_type, ingestion_date, source_file_name, ingested_at,
       CASE WHEN CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END IS NULL THEN 'invalid_time' ELSE 'missing_duid' END AS reason
FROM unit_dispatch_raw WHERE CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END IS NULL OR duid IS NULL
