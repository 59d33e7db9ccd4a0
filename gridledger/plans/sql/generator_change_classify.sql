WITH latest_date AS (
  SELECT max(snapshot_date) AS d FROM (SELECT snapshot_date FROM generator_snapshots GROUP BY snapshot_date
    HAVING count(*) FILTER (WHERE duid IS NULL) = 0 AND count(DISTINCT duid) = count(*)) a
), latest AS (
  SELECT g.* FROM generator_snapshots g JOIN latest_date l ON g.snapshot_date = l.d
),
before_copies AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS copy_no,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT snapshot_date FROM generator_snapshots WHERE snapshot_date < (SELECT max(snapshot_date) FROM (SELECT snapshot_date FROM generator_snapshots GROUP BY snapshot_date HAVING count(*) FILTER (WHERE duid IS NULL) = 0 AND count(DISTINCT duid) = count(*)) z) GROUP BY snapshot_date
        HAVING count(*) FILTER (WHERE duid IS NULL) = 0 AND count(DISTINCT duid) = count(*)) a
), before_marked AS (
  SELECT g.duid, g.station_name, g.region_id, g.fuel_type, g.owner, g.registered_capacity_mw, c.snapshot_date, c.copy_no, c.next_date,
         CASE WHEN lag(c.copy_no) OVER w IS NULL OR lag(c.copy_no) OVER w <> c.copy_no - 1
                   OR lag(station_name) OVER w IS DISTINCT FROM station_name OR lag(region_id) OVER w IS DISTINCT FROM region_id OR lag(fuel_type) OVER w IS DISTINCT FROM fuel_type OR lag(owner) OVER w IS DISTINCT FROM owner OR lag(registered_capacity_mw) OVER w IS DISTINCT FROM registered_capacity_mw THEN 1 ELSE 0 END AS starts
  FROM generator_snapshots g JOIN before_copies c USING (snapshot_date)
  WINDOW w AS (PARTITION BY g.duid ORDER BY c.copy_no)
), before_numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY duid ORDER BY copy_no ROWS UNBOUNDED PRECEDING) AS version
  FROM before_marked
), before AS (
  SELECT duid, arg_min_null(station_name, copy_no) AS station_name,
         arg_min_null(region_id, copy_no) AS region_id,
         arg_min_null(fuel_type, copy_no) AS fuel_type,
         arg_min_null(owner, copy_no) AS owner,
         arg_min_null(registered_capacity_mw, copy_no) AS registered_capacity_mw,
         CASE WHEN min(copy_no) = 0 THEN TIMESTAMP '2024-01-01 00:00:00'
              ELSE CAST(min(snapshot_date) AS TIMESTAMP) END AS effective_from,
         coalesce(CAST(arg_max_null(next_date, copy_no) AS TIMESTAMP), TIMESTAMP '9999-12-31 00:00:00') AS effective_to
  FROM before_numbered GROUP BY duid, version
),
open_before AS (
  SELECT * FROM before WHERE effective_to = TIMESTAMP '9999-12-31 00:00:00'
), changes AS (
  SELECT coalesce(n.duid, o.duid) AS duid,
         CASE WHEN o.duid IS NULL THEN 'new' WHEN n.duid IS NULL THEN 'deleted'
              WHEN n.station_name IS NOT DISTINCT FROM o.station_name AND n.region_id IS NOT DISTINCT FROM o.region_id
               AND n.fuel_type IS NOT DISTINCT FROM o.fuel_type AND n.owner IS NOT DISTINCT FROM o.owner
               AND n.registered_capacity_mw IS NOT DISTINCT FROM o.registered_capacity_mw THEN 'unchanged'
              ELSE 'changed' END AS change_type,
         n.station_name AS n_station_name, n.region_id AS n_region_id, n.fuel_type AS n_fuel_type,
         n.owner AS n_owner, n.registered_capacity_mw AS n_registered_capacity_mw,
         o.station_name AS o_station_name, o.region_id AS o_region_id, o.fuel_type AS o_fuel_type,
         o.owner AS o_owner, o.registered_capacity_mw AS o_registered_capacity_mw, o.effective_from AS o_effective_from
  FROM latest n FULL OUTER JOIN open_before o ON n.duid = o.duid
)
SELECT duid, change_type, (SELECT d FROM latest_date) AS snapshot_date FROM changes
