WITH silver_dispatch AS (
  SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, duid,
         dispatch_mw, availability_mw, fuel_type
  FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM unit_dispatch_raw) r
  WHERE t IS NOT NULL AND duid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, duid ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, dispatch_mw DESC NULLS LAST, availability_mw DESC NULLS LAST,
      region_id DESC NULLS LAST, fuel_type DESC NULLS LAST) = 1
)
SELECT dispatch_date, duid, count(*) AS readings_over,
       CAST(round(max(CAST(dispatch_mw AS DECIMAL(38, 12)) - CAST(availability_mw AS DECIMAL(38, 12))), 3) AS DOUBLE) AS max_excess_mw,
       CAST(round(sum(CAST(dispatch_mw AS DECIMAL(38, 12)) - CAST(availability_mw AS DECIMAL(38, 12))), 3) AS DOUBLE) AS total_excess_mw
FROM silver_dispatch WHERE dispatch_mw > availability_mw
GROUP BY dispatch_date, duid
