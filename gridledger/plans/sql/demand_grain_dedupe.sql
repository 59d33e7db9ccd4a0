SELECT interval_datetime, region_id, rrp, total_demand_mw, scheduled_generation_mw, ingestion_date, source_file_name, ingested_at
FROM region_demand_raw
QUALIFY row_number() OVER (PARTITION BY interval_datetime, region_id ORDER BY ingestion_date DESC,
    ingested_at DESC, source_file_name DESC, rrp DESC NULLS LAST, total_demand_mw DESC NULLS LAST,
    scheduled_generation_mw DESC NULLS LAST) = 1
