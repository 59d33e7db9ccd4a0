WITH rows AS (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM unit_dispatch_raw)
SELECT CAST(t AS DATE) AS dispatch_date, count(*) AS raw_rows,
       count(*) FILTER (WHERE t IS NULL OR duid IS NULL) AS rejected_rows,
       count(*) - count(*) FILTER (WHERE t IS NULL OR duid IS NULL)
         - count(DISTINCT CASE WHEN t IS NOT NULL AND duid IS NOT NULL THEN (t, duid) END) AS duplicate_rows,
       count(DISTINCT CASE WHEN t IS NOT NULL AND duid IS NOT NULL THEN (t, duid) END) AS silver_rows
FROM rows GROUP BY ALL
