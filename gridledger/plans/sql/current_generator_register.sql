WITH history_copies AS (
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
)
SELECT duid, station_name, region_id, fuel_type, owner, registered_capacity_mw, effective_from
FROM history WHERE effective_to = TIMESTAMP '9999-12-31 00:00:00'
