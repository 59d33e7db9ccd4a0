SELECT t AS interval_datetime, region_id, count(*) AS row_count,
       count(DISTINCT ROW(rrp)) AS price_versions,
       count(DISTINCT source_file_name) AS file_count
FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM region_demand_raw) r WHERE t IS NOT NULL AND region_id IS NOT NULL
GROUP BY t, region_id HAVING count(*) > 1
