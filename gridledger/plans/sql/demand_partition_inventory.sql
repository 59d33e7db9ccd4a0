SELECT ingestion_date, count(*) AS row_count, count(DISTINCT source_file_name) AS file_count,
       count(DISTINCT region_id) AS region_count, min(CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END) AS min_interval, max(CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END) AS max_interval,
       CAST(DATE '2024-02-01' - ingestion_date AS INTEGER) AS age_days
FROM region_demand_raw GROUP BY ingestion_date
