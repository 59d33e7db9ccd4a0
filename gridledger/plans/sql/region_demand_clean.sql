SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, rrp,
       total_demand_mw, scheduled_generation_mw
FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM region_demand_raw) r
WHERE t IS NOT NULL AND region_id IS NOT NULL
