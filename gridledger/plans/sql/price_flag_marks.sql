WITH silver_demand AS (
  SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, rrp,
         total_demand_mw, scheduled_generation_mw
  FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM region_demand_raw) r
  WHERE t IS NOT NULL AND region_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, region_id ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, rrp DESC NULLS LAST, total_demand_mw DESC NULLS LAST,
      scheduled_generation_mw DESC NULLS LAST) = 1
)
SELECT interval_datetime, region_id, rrp,
       CAST(CASE WHEN CASE WHEN isnan(rrp) THEN NULL ELSE rrp END >= 17500 THEN 1 ELSE 0 END AS INTEGER) AS at_price_cap,
       CAST(CASE WHEN CASE WHEN isnan(rrp) THEN NULL ELSE rrp END < 0 THEN 1 ELSE 0 END AS INTEGER) AS negative_price
FROM silver_demand
