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
)
SELECT * FROM landed_enriched
