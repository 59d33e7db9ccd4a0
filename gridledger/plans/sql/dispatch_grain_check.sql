SELECT t AS interval_datetime, duid, count(*) AS row_count,
       count(DISTINCT (region_id, dispatch_mw, availability_mw, fuel_type)) AS value_versions,
       count(DISTINCT source_file_name) AS file_count
FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM unit_dispatch_raw) r WHERE t IS NOT NULL AND duid IS NOT NULL
GROUP BY t, duid HAVING count(*) > 1
