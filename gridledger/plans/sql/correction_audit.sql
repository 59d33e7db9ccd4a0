WITH rows AS (
  SELECT *, CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM unit_dispatch_raw WHERE CASE WHEN regexp_full_match(interval_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(interval_datetime, '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND duid IS NOT NULL
), firsts AS (
  SELECT t, duid, dispatch_mw AS first_dispatch_mw FROM rows
  QUALIFY row_number() OVER (PARTITION BY t, duid ORDER BY ingestion_date, ingested_at, source_file_name,
      dispatch_mw ASC NULLS FIRST, availability_mw ASC NULLS FIRST) = 1
), finals AS (
  SELECT t, duid, dispatch_mw AS final_dispatch_mw FROM rows
  QUALIFY row_number() OVER (PARTITION BY t, duid ORDER BY ingestion_date DESC, ingested_at DESC,
      source_file_name DESC, dispatch_mw DESC NULLS LAST, availability_mw DESC NULLS LAST,
      region_id DESC NULLS LAST, fuel_type DESC NULLS LAST) = 1
), files AS (
  SELECT t, duid, count(DISTINCT source_file_name) AS file_count FROM rows GROUP BY t, duid
  HAVING count(DISTINCT source_file_name) >= 2
)
SELECT f.t AS interval_datetime, f.duid, f.file_count, a.first_dispatch_mw, b.final_dispatch_mw,
       a.first_dispatch_mw IS DISTINCT FROM b.final_dispatch_mw AS changed
FROM files f JOIN firsts a USING (t, duid) JOIN finals b USING (t, duid)
