SELECT snapshot_date, sum(n) AS row_count,
       coalesce(sum(n) FILTER (WHERE duid IS NULL), 0) AS null_duid_rows,
       count(*) FILTER (WHERE duid IS NOT NULL AND n > 1) AS repeated_duids,
       coalesce(sum(n) FILTER (WHERE duid IS NULL), 0) = 0 AND count(*) FILTER (WHERE duid IS NOT NULL AND n > 1) = 0
         AS accepted
FROM (SELECT snapshot_date, duid, count(*) AS n FROM generator_snapshots GROUP BY snapshot_date, duid) k
GROUP BY snapshot_date
