WITH silver_demand AS (
  SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, rrp,
         total_demand_mw, scheduled_generation_mw
  FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM region_demand_raw) r
  WHERE t IS NOT NULL AND region_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, region_id ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, rrp DESC NULLS LAST, total_demand_mw DESC NULLS LAST,
      scheduled_generation_mw DESC NULLS LAST) = 1
)
SELECT dispatch_date, region_id, CASE WHEN (count(CASE WHEN isnan(rrp) THEN NULL ELSE rrp END)) <> 0 THEN CAST(sign(sum(CAST(CASE WHEN isnan(rrp) THEN NULL ELSE rrp END AS DECIMAL(38, 12)))) * sign(count(CASE WHEN isnan(rrp) THEN NULL ELSE rrp END)) * ((CAST(replace(CAST(CAST(abs(sum(CAST(CASE WHEN isnan(rrp) THEN NULL ELSE rrp END AS DECIMAL(38, 12)))) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(count(CASE WHEN isnan(rrp) THEN NULL ELSE rrp END)) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(count(CASE WHEN isnan(rrp) THEN NULL ELSE rrp END)) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END AS avg_rrp,
       min(CASE WHEN isnan(rrp) THEN NULL ELSE rrp END) AS min_rrp, max(CASE WHEN isnan(rrp) THEN NULL ELSE rrp END) AS max_rrp,
       count(*) FILTER (WHERE CASE WHEN isnan(rrp) THEN NULL ELSE rrp END >= 17500) AS count_intervals_at_price_cap,
       count(*) FILTER (WHERE CASE WHEN isnan(rrp) THEN NULL ELSE rrp END < 0) AS count_intervals_negative_price,
       count(*) AS interval_count
FROM silver_demand GROUP BY dispatch_date, region_id
