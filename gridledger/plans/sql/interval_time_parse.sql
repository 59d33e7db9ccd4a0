SELECT interval_text, CASE WHEN regexp_full_match(interval_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_text, '%Y-%m-%d %H:%M:%S') END AS interval_datetime,
       CAST(CASE WHEN regexp_full_match(interval_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_text, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dispatch_date
FROM (SELECT interval_datetime AS interval_text FROM unit_dispatch_raw
      UNION SELECT interval_datetime FROM region_demand_raw) u
