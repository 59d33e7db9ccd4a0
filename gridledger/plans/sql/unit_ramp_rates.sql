WITH silver_dispatch AS (
  SELECT t AS interval_datetime, CAST(t AS DATE) AS dispatch_date, region_id, duid,
         dispatch_mw, availability_mw, fuel_type
  FROM (SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM unit_dispatch_raw) r
  WHERE t IS NOT NULL AND duid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, duid ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, dispatch_mw DESC NULLS LAST, availability_mw DESC NULLS LAST,
      region_id DESC NULLS LAST, fuel_type DESC NULLS LAST) = 1
),
paired AS (
  SELECT dispatch_date, duid, interval_datetime, dispatch_mw,
         lag(interval_datetime) OVER w AS prev_t, lag(dispatch_mw) OVER w AS prev_mw
  FROM silver_dispatch
  WINDOW w AS (PARTITION BY duid ORDER BY interval_datetime)
), steps AS (
  SELECT dispatch_date, duid, CAST(dispatch_mw AS DECIMAL(38, 12)) - CAST(prev_mw AS DECIMAL(38, 12)) AS step
  FROM paired
  WHERE interval_datetime = prev_t + INTERVAL 5 MINUTE AND dispatch_mw IS NOT NULL AND prev_mw IS NOT NULL
)
SELECT dispatch_date, duid, count(*) AS step_count,
       CAST(round(greatest(max(step), 0), 3) AS DOUBLE) AS max_ramp_up_mw,
       CAST(round(greatest(-min(step), 0), 3) AS DOUBLE) AS max_ramp_down_mw
FROM steps GROUP BY dispatch_date, duid
