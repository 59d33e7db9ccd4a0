SELECT interval_datetime, region_id, rrp, total_demand_mw, scheduled_generation_mw, ingestion_date, source_file_name, ingested_at
FROM region_demand_raw WHERE CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND region_id IS NOT NULL
