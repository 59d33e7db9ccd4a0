SELECT region_id,
       CAST(round(avg(try_cast(rrp AS DECIMAL(38, 12))), 2) AS DOUBLE) AS avg_rrp,
       min(nanvl(rrp, CAST(NULL AS DOUBLE))) AS min_rrp,
       max(nanvl(rrp, CAST(NULL AS DOUBLE))) AS max_rrp,
       count_if(nanvl(rrp, CAST(NULL AS DOUBLE)) >= 17500) AS count_intervals_at_price_cap,
       count_if(nanvl(rrp, CAST(NULL AS DOUBLE)) < 0) AS count_intervals_negative_price
FROM silver.region_demand_interval
GROUP BY region_id
