WITH sums AS (
  SELECT region_id,
         CASE WHEN fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO') THEN 'RENEWABLES' ELSE fuel_type END
           AS fuel_type_category,
         sum(CAST(dispatch_mw AS DECIMAL(38, 12))) AS total_exact
  FROM unit_dispatch_raw GROUP BY ALL
), totals AS (
  SELECT *, CAST(total_exact AS DOUBLE) AS total_dispatch_mw,
         sum(total_exact) OVER (PARTITION BY region_id) AS region_exact,
         CAST(sum(total_exact) OVER (PARTITION BY region_id) AS DOUBLE) AS region_total_dispatch_mw
  FROM sums
)
SELECT region_id, fuel_type_category,
       CASE WHEN (region_exact) <> 0 THEN CAST(sign(total_exact * 100) * sign(region_exact) * ((CAST(replace(CAST(CAST(abs(total_exact * 100) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(region_exact) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(region_exact) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END AS percentage_of_total_regional_dispatch
FROM totals
