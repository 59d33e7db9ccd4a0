WITH silver_demand AS (
  SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, rrp,
         total_demand_mw, scheduled_generation_mw
  FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM region_demand_raw) r
  WHERE t IS NOT NULL AND region_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, region_id ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, rrp DESC NULLS LAST, total_demand_mw DESC NULLS LAST,
      scheduled_generation_mw DESC NULLS LAST) = 1
),
gaps AS (
  SELECT dispatch_date, region_id,
         CAST(CASE WHEN isnan(total_demand_mw) THEN NULL ELSE total_demand_mw END AS DECIMAL(38, 12)) - CAST(CASE WHEN isnan(scheduled_generation_mw) THEN NULL ELSE scheduled_generation_mw END AS DECIMAL(38, 12)) AS gap
  FROM silver_demand
)
SELECT dispatch_date, region_id, count(*) AS short_intervals,
       CASE WHEN (1) <> 0 THEN CAST(sign(max(gap)) * sign(1) * ((CAST(replace(CAST(CAST(abs(max(gap)) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(1) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(1) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END AS max_shortfall_mw,
       CASE WHEN (1) <> 0 THEN CAST(sign(sum(gap)) * sign(1) * ((CAST(replace(CAST(CAST(abs(sum(gap)) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(1) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(1) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END AS total_shortfall_mw
FROM gaps WHERE gap > 0
GROUP BY dispatch_date, region_id
