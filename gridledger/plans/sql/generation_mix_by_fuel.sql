WITH silver_dispatch AS (
  SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, duid,
         dispatch_mw, availability_mw, fuel_type
  FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM unit_dispatch_raw) r
  WHERE t IS NOT NULL AND duid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, duid ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, dispatch_mw DESC NULLS LAST, availability_mw DESC NULLS LAST,
      region_id DESC NULLS LAST, fuel_type DESC NULLS LAST) = 1
),
sums AS (
  SELECT region_id,
         CASE WHEN fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO') THEN 'RENEWABLES' ELSE fuel_type END
           AS fuel_type_category,
         sum(CAST(dispatch_mw AS DECIMAL(38, 12))) AS total_exact
  FROM silver_dispatch GROUP BY ALL
), totals AS (
  SELECT *, CAST(total_exact AS DOUBLE) AS total_dispatch_mw,
         sum(total_exact) OVER (PARTITION BY region_id) AS region_exact,
         CAST(sum(total_exact) OVER (PARTITION BY region_id) AS DOUBLE) AS region_total_dispatch_mw
  FROM sums
)
SELECT region_id, fuel_type_category,
       CASE WHEN (region_exact) <> 0 THEN CAST(sign(total_exact * 100) * sign(region_exact) * ((CAST(replace(CAST(CAST(abs(total_exact * 100) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(region_exact) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(region_exact) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END AS percentage_of_total_regional_dispatch
FROM totals
