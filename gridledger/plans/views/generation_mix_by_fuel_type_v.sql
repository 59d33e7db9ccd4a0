WITH sums AS (
  SELECT region_id,
         CASE WHEN fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO') THEN 'RENEWABLES' ELSE fuel_type END AS fuel_type_category,
         sum(try_cast(dispatch_mw AS DECIMAL(38, 12))) AS part
  FROM silver.unit_dispatch_interval
  GROUP BY ALL
), shares AS (
  SELECT region_id, fuel_type_category, try_cast(part AS DECIMAL(30, 9)) AS part,
         nullif(try_cast(sum(part) OVER (PARTITION BY region_id) AS DECIMAL(30, 9)), 0) AS total
  FROM sums
)
-- Whole-number division rounds the exact quotient half up once.
SELECT region_id, fuel_type_category,
       sign(part) * sign(total) * ((abs(part) * 20000 + abs(total)) div (abs(total) * 2)) / 100D
         AS percentage_of_total_regional_dispatch
FROM shares
