WITH silver_demand AS (
  SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, rrp,
         total_demand_mw, scheduled_generation_mw
  FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM region_demand_raw) r
  WHERE t IS NOT NULL AND region_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, region_id ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, rrp DESC NULLS LAST, total_demand_mw DESC NULLS LAST,
      scheduled_generation_mw DESC NULLS LAST) = 1
),
silver_dispatch AS (
  SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, duid,
         dispatch_mw, availability_mw, fuel_type
  FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM unit_dispatch_raw) r
  WHERE t IS NOT NULL AND duid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, duid ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, dispatch_mw DESC NULLS LAST, availability_mw DESC NULLS LAST,
      region_id DESC NULLS LAST, fuel_type DESC NULLS LAST) = 1
)
SELECT p.interval_datetime, p.region_id, p.rrp, u.duid, u.dispatch_mw
FROM silver_demand p JOIN silver_dispatch u ON p.interval_datetime = u.interval_datetime AND p.region_id = u.region_id
WHERE CASE WHEN isnan(p.rrp) THEN NULL ELSE p.rrp END >= 17500
