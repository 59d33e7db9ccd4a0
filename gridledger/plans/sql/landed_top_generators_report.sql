WITH register AS (
  SELECT duid, station_name, fuel_type, owner, registered_capacity_mw,
         TIMESTAMP '2024-01-01 00:00:00' AS effective_from, TIMESTAMP '9999-12-31 00:00:00' AS effective_to
  FROM generator_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM generator_snapshots)
), facts AS (
  SELECT CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS interval_datetime, CAST(CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dispatch_date, region_id, duid,
         dispatch_mw, availability_mw
  FROM unit_dispatch_raw
), landed_enriched AS (
  SELECT f.interval_datetime, f.dispatch_date, f.region_id, f.duid, f.dispatch_mw, f.availability_mw,
         h.station_name, h.fuel_type, h.owner, h.registered_capacity_mw
  FROM facts f LEFT JOIN register h
    ON f.duid = h.duid AND f.interval_datetime >= h.effective_from AND f.interval_datetime < h.effective_to
),
unit_totals AS (
  SELECT duid, station_name, owner, fuel_type, region_id, registered_capacity_mw, sum(CAST(dispatch_mw AS DECIMAL(38, 12))) AS mw_exact, count(interval_datetime) AS interval_count
  FROM landed_enriched GROUP BY duid, station_name, owner, fuel_type, region_id, registered_capacity_mw
), scored AS (
  SELECT *, CAST(mw_exact AS DOUBLE) AS total_dispatch_mw, CASE WHEN (12) <> 0 THEN CAST(sign(mw_exact) * sign(12) * ((CAST(replace(CAST(CAST(abs(mw_exact) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(12) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(12) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END AS total_dispatch_mwh,
         registered_capacity_mw * interval_count * (CAST(5 AS DOUBLE) / 60) AS max_possible_mwh
  FROM unit_totals
), factored AS (
  SELECT *, CASE WHEN registered_capacity_mw * interval_count > 0 THEN CASE WHEN (CAST(registered_capacity_mw AS DECIMAL(38, 12)) * interval_count) <> 0 THEN CAST(sign(CAST(total_dispatch_mwh AS DECIMAL(38, 12)) * 1200) * sign(CAST(registered_capacity_mw AS DECIMAL(38, 12)) * interval_count) * ((CAST(replace(CAST(CAST(abs(CAST(total_dispatch_mwh AS DECIMAL(38, 12)) * 1200) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(CAST(registered_capacity_mw AS DECIMAL(38, 12)) * interval_count) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(CAST(registered_capacity_mw AS DECIMAL(38, 12)) * interval_count) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END END
           AS capacity_factor_pct
  FROM scored
)
SELECT station_name AS station, owner, fuel_type, region_id AS region, total_dispatch_mwh, capacity_factor_pct
FROM factored
ORDER BY total_dispatch_mwh DESC NULLS LAST, duid ASC NULLS LAST, station_name ASC NULLS LAST, owner ASC NULLS LAST,
         fuel_type ASC NULLS LAST, region_id ASC NULLS LAST, registered_capacity_mw ASC NULLS LAST
LIMIT 10
