WITH sums AS (
  SELECT duid, station_name, owner, fuel_type, region_id, registered_capacity_mw,
         CAST(round(sum(try_cast(dispatch_mw AS DECIMAL(38, 12))) / 12, 2) AS DOUBLE) AS total_dispatch_mwh,
         try_cast(registered_capacity_mw AS DECIMAL(18, 6)) * CAST(count(interval_datetime) AS DECIMAL(12, 0)) * 5 AS possible
  FROM silver.unit_dispatch_enriched_mv
  GROUP BY duid, station_name, owner, fuel_type, region_id, registered_capacity_mw
), leaders AS (
  SELECT *, try_cast(total_dispatch_mwh AS DECIMAL(28, 9)) * 60 AS energy
  FROM sums
  ORDER BY total_dispatch_mwh DESC NULLS LAST, duid NULLS LAST, station_name NULLS LAST, owner NULLS LAST,
           fuel_type NULLS LAST, region_id NULLS LAST, registered_capacity_mw NULLS LAST
  LIMIT 10
)
-- Whole-number division rounds the exact quotient half up once.
SELECT station_name AS station, owner, fuel_type, region_id AS region, total_dispatch_mwh,
       CASE WHEN possible > 0 THEN
         sign(energy) * ((abs(energy) * 20000 + possible) div (possible * 2)) / 100D END AS capacity_factor_pct
FROM leaders
