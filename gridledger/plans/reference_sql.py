"""DuckDB reference SQL for the named queries, used to test them.

Each ``sql/<name>.sql`` file states in SQL what one query returns, over the
feed tables registered as views under their own names (unit_dispatch_raw,
region_demand_raw, generator_snapshots, mail_messages). Queries that compute
the same rows another way (incremental or streaming loads, reruns) share the
file of the rows they must equal.
"""

from __future__ import annotations

from importlib import resources

# Queries whose result must equal the rows another file states.
SAME_ROWS_AS = {
    "incremental_silver_dispatch_load": "silver_dispatch_load",
    "incremental_silver_demand_load": "silver_demand_load",
}

# The three gold reports, numbered in reading order; each {name} is that report's own SQL.
REPORT_PACK = """
SELECT report, CAST(position AS INTEGER) AS position, region_id, avg_rrp, min_rrp, max_rrp, count_intervals_at_price_cap,
       count_intervals_negative_price, fuel_type_category, percentage_of_total_regional_dispatch,
       station, owner, fuel_type, total_dispatch_mwh, capacity_factor_pct
FROM (
  SELECT 'A' AS report, row_number() OVER (ORDER BY region_id NULLS FIRST) AS position, * FROM ({region_price_summary})
  UNION ALL BY NAME
  SELECT 'B' AS report, row_number() OVER (ORDER BY region_id NULLS FIRST, percentage_of_total_regional_dispatch DESC NULLS LAST,
         fuel_type_category NULLS FIRST) AS position, * FROM ({generation_mix_by_fuel})
  UNION ALL BY NAME
  SELECT 'C' AS report, row_number() OVER () AS position, region AS region_id, station, owner, fuel_type, total_dispatch_mwh,
         capacity_factor_pct FROM ({top_generators_by_volume})
)
"""

# Rows of the published objects by their names in the catalog; each {name} is the SQL of the job that fills one.
WAREHOUSE = """
SELECT 'bronze.region_demand_raw' AS object_name, count(*) AS row_count, 'ingestion_date' AS partition_column FROM region_demand_raw
UNION ALL SELECT 'bronze.unit_dispatch_raw', count(*), 'ingestion_date' FROM unit_dispatch_raw
UNION ALL SELECT 'bronze.reference_generators_raw', count(*), NULL FROM generator_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM generator_snapshots)
UNION ALL SELECT 'silver.region_demand_interval', count(*), 'dispatch_date' FROM ({silver_demand_load})
UNION ALL SELECT 'silver.unit_dispatch_interval', count(*), 'dispatch_date' FROM ({silver_dispatch_load})
UNION ALL SELECT 'silver.reference_generators_scd2', count(*), NULL FROM ({generator_history_build})
UNION ALL SELECT 'silver.unit_dispatch_enriched_mv', count(*), NULL FROM ({enriched_dispatch_refresh})
UNION ALL SELECT 'gold.region_price_summary_v', count(*), NULL FROM ({region_price_summary})
UNION ALL SELECT 'gold.generation_mix_by_fuel_type_v', count(*), NULL FROM ({generation_mix_by_fuel})
UNION ALL SELECT 'gold.top_10_generators_by_dispatch_volume_v', count(*), NULL FROM ({top_generators_by_volume})
"""

# The enriched table, with the dates that hold new rows or readings whose attributes the later register copies change.
PARTITION_REFRESH = """
WITH now AS ({enriched_dispatch_refresh}), before AS (
  WITH generator_snapshots AS (
    SELECT * FROM main.generator_snapshots WHERE snapshot_date = (
      SELECT min(snapshot_date) FROM ({snapshot_validation}) WHERE accepted)
  ) SELECT * FROM ({enriched_dispatch_refresh})
), loaded AS (
  WITH unit_dispatch_raw AS (
    SELECT * FROM main.unit_dispatch_raw WHERE ingestion_date = (SELECT max(ingestion_date) FROM main.unit_dispatch_raw)
  ) SELECT DISTINCT dispatch_date FROM ({silver_dispatch_load})
), changed AS (
  SELECT DISTINCT n.dispatch_date FROM now n JOIN before b USING (interval_datetime, duid)
  WHERE (n.station_name, n.fuel_type, n.owner, n.registered_capacity_mw) IS DISTINCT FROM
        (b.station_name, b.fuel_type, b.owner, b.registered_capacity_mw)
)
SELECT *, dispatch_date IN (SELECT dispatch_date FROM loaded UNION SELECT dispatch_date FROM changed) AS rewritten FROM now
"""

# Readings whose newest delivery is the withdrawn load, with the reading that silver would hold without it.
WITHDRAWAL = """
WITH given AS (
  SELECT (SELECT coalesce(max(ingestion_date) FILTER (ingestion_date < newest), max(newest))
          FROM unit_dispatch_raw, (SELECT max(ingestion_date) AS newest FROM unit_dispatch_raw)) AS day
), before AS ({silver_dispatch_load}), after AS (
  WITH unit_dispatch_raw AS (SELECT * FROM main.unit_dispatch_raw WHERE ingestion_date <> (SELECT day FROM given))
  SELECT * FROM ({silver_dispatch_load})
), newest AS (
  SELECT interval_datetime AS text, duid, max(ingestion_date) AS loaded FROM unit_dispatch_raw GROUP BY ALL
)
SELECT b.interval_datetime, b.duid, CASE WHEN a.duid IS NULL THEN 'removed' ELSE 'restored' END AS action,
       b.dispatch_mw AS withdrawn_dispatch_mw, a.dispatch_mw
FROM before b JOIN newest n ON n.text = strftime(b.interval_datetime, '%Y-%m-%d %H:%M:%S') AND n.duid = b.duid AND n.loaded = (SELECT day FROM given)
LEFT JOIN after a ON a.interval_datetime = b.interval_datetime AND a.duid = b.duid
"""

# Sums over finite readings; a price counts only where the region's interval has one.
CURTAILMENT = """
WITH readings AS (
  SELECT *, greatest(availability_mw - dispatch_mw, 0) AS curtailed_mw FROM ({silver_dispatch_load})
  WHERE fuel_type IN ('WIND', 'SOLAR_UTILITY') AND isfinite(dispatch_mw) AND isfinite(availability_mw)
), negative AS (
  SELECT interval_datetime, region_id FROM ({silver_demand_with_mailbox}) WHERE rrp < 0 AND NOT isnan(rrp)
)
SELECT r.region_id, fuel_type, dispatch_date, sum(availability_mw) / 12 AS available_mwh, sum(curtailed_mw) / 12 AS curtailed_mwh,
       coalesce(sum(curtailed_mw) FILTER (n.region_id IS NOT NULL), 0) / 12 AS negative_price_curtailed_mwh
FROM readings r LEFT JOIN negative n ON n.interval_datetime = r.interval_datetime AND n.region_id = r.region_id
GROUP BY ALL
"""

COMPOSED = {"ordered_gold_reports": REPORT_PACK, "warehouse_publish": WAREHOUSE, "enriched_partition_refresh": PARTITION_REFRESH, "load_withdrawal": WITHDRAWAL,
            "renewable_curtailment": CURTAILMENT}


def sql_text(name: str) -> str:
    """The reference SQL of one file in ``sql/``."""
    return (resources.files("gridledger.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query SQL can state."""
    folder = resources.files("gridledger.plans") / "sql"
    out = {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
    out.update({alias: out[target] for alias, target in SAME_ROWS_AS.items()})
    parts = {name: text.rstrip().rstrip(";") for name, text in out.items()}
    out.update({name: text.format_map(parts) for name, text in COMPOSED.items()})
    return dict(sorted(out.items()))
