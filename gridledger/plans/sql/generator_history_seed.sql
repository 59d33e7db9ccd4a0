WITH first_copy AS (
  SELECT min(snapshot_date) AS d FROM generator_snapshots
), ok AS (
  SELECT g.* FROM generator_snapshots g, first_copy f WHERE g.snapshot_date = f.d
)
SELECT duid, station_name, region_id, fuel_type, owner, registered_capacity_mw,
       TIMESTAMP '2024-01-01 00:00:00' AS effective_from, TIMESTAMP '9999-12-31 00:00:00' AS effective_to
FROM ok
WHERE (SELECT count(*) FILTER (WHERE duid IS NULL) = 0 AND count(DISTINCT duid) = count(*) FROM ok)
