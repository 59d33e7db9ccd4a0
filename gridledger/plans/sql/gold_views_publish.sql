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
),
history_copies AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS copy_no,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT snapshot_date FROM generator_snapshots WHERE TRUE GROUP BY snapshot_date
        HAVING count(*) FILTER (WHERE duid IS NULL) = 0 AND count(DISTINCT duid) = count(*)) a
), history_marked AS (
  SELECT g.duid, g.station_name, g.region_id, g.fuel_type, g.owner, g.registered_capacity_mw, c.snapshot_date, c.copy_no, c.next_date,
         CASE WHEN lag(c.copy_no) OVER w IS NULL OR lag(c.copy_no) OVER w <> c.copy_no - 1
                   OR lag(station_name) OVER w IS DISTINCT FROM station_name OR lag(region_id) OVER w IS DISTINCT FROM region_id OR lag(fuel_type) OVER w IS DISTINCT FROM fuel_type OR lag(owner) OVER w IS DISTINCT FROM owner OR lag(registered_capacity_mw) OVER w IS DISTINCT FROM registered_capacity_mw THEN 1 ELSE 0 END AS starts
  FROM generator_snapshots g JOIN history_copies c USING (snapshot_date)
  WINDOW w AS (PARTITION BY g.duid ORDER BY c.copy_no)
), history_numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY duid ORDER BY copy_no ROWS UNBOUNDED PRECEDING) AS version
  FROM history_marked
), history AS (
  SELECT duid, arg_min_null(station_name, copy_no) AS station_name,
         arg_min_null(region_id, copy_no) AS region_id,
         arg_min_null(fuel_type, copy_no) AS fuel_type,
         arg_min_null(owner, copy_no) AS owner,
         arg_min_null(registered_capacity_mw, copy_no) AS registered_capacity_mw,
         CASE WHEN min(copy_no) = 0 THEN TIMESTAMP '2024-01-01 00:00:00'
              ELSE CAST(min(snapshot_date) AS TIMESTAMP) END AS effective_from,
         coalesce(CAST(arg_max_null(next_date, copy_no) AS TIMESTAMP), TIMESTAMP '9999-12-31 00:00:00') AS effective_to
  FROM history_numbered GROUP BY duid, version
),
enriched AS (
  SELECT f.interval_datetime, f.dispatch_date, f.region_id, f.duid, f.dispatch_mw, f.availability_mw,
         h.station_name, h.fuel_type, h.owner, h.registered_capacity_mw
  FROM silver_dispatch f LEFT JOIN history h
    ON f.duid = h.duid AND f.interval_datetime >= h.effective_from AND f.interval_datetime < h.effective_to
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
),
unit_totals AS (
  SELECT duid, station_name, owner, fuel_type, region_id, registered_capacity_mw, sum(CAST(dispatch_mw AS DECIMAL(38, 12))) AS mw_exact, count(interval_datetime) AS interval_count
  FROM enriched GROUP BY duid, station_name, owner, fuel_type, region_id, registered_capacity_mw
), scored AS (
  SELECT *, CAST(mw_exact AS DOUBLE) AS total_dispatch_mw, CASE WHEN (12) <> 0 THEN CAST(sign(mw_exact) * sign(12) * ((CAST(replace(CAST(CAST(abs(mw_exact) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(12) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(12) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END AS total_dispatch_mwh,
         registered_capacity_mw * interval_count * (CAST(5 AS DOUBLE) / 60) AS max_possible_mwh
  FROM unit_totals
), factored AS (
  SELECT *, CASE WHEN registered_capacity_mw * interval_count > 0 THEN CASE WHEN (CAST(registered_capacity_mw AS DECIMAL(38, 12)) * interval_count) <> 0 THEN CAST(sign(CAST(total_dispatch_mwh AS DECIMAL(38, 12)) * 1200) * sign(CAST(registered_capacity_mw AS DECIMAL(38, 12)) * interval_count) * ((CAST(replace(CAST(CAST(abs(CAST(total_dispatch_mwh AS DECIMAL(38, 12)) * 1200) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + CAST(replace(CAST(CAST(abs(CAST(registered_capacity_mw AS DECIMAL(38, 12)) * interval_count) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT)) // (2 * CAST(replace(CAST(CAST(abs(CAST(registered_capacity_mw AS DECIMAL(38, 12)) * interval_count) AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT))) AS DOUBLE) / 100 END END
           AS capacity_factor_pct
  FROM scored
)
SELECT 'region_price_summary_v' AS view_name, count(*) AS row_count FROM (SELECT DISTINCT region_id FROM silver_demand) r
UNION ALL SELECT 'generation_mix_by_fuel_type_v', count(*) FROM totals
UNION ALL SELECT 'top_10_generators_by_dispatch_volume_v', least(count(*), 10) FROM factored
