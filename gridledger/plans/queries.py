"""Named queries over one folder of feed tables.

Each query takes ``(spark, tables_dir)``, reads the Parquet tables
``<tables_dir>/<name>.parquet`` (the landed feed rows, the daily register
copies and the mailbox export) and returns a DataFrame. Queries that store
tables write them to a fresh folder under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.config import DISPATCH_FILE_NAME, REGION_FILE_NAME, REGION_LANDING_PREFIX
from gridledger.functions.categories import fuel_category, price_flags
from gridledger.functions.time import dispatch_date, parse_interval_time, utc_date
from gridledger.operators import history as hist
from gridledger.operators.cleaning import (
    clean_region_demand,
    clean_unit_dispatch,
    drop_null_values,
    keep_valid_keys,
    rejected_rows,
)
from gridledger.operators.dedupe import DEMAND_SURVIVOR_ORDER, dedupe_on_grain
from gridledger.operators.joins import point_in_time_join
from gridledger.operators.quality import (
    affected_dates,
    corrections,
    grain_check,
    late_rows,
    load_inventory,
    reconcile_bronze_silver,
    unmatched_units,
)
from gridledger.operators.silver import silver_region_demand, silver_unit_dispatch
from gridledger.plans import loads, reports
from gridledger.session import apply_market_settings, new_workspace
from gridledger.sources.landing import day_from_path, write_dated_landing
from gridledger.sources.tables import (
    publish_views,
    read_latest_version,
    read_table,
    write_bronze,
    write_partitioned,
)

# Parameters of the windowed and point-in-time queries.
WINDOW_START, WINDOW_END = "2024-01-02", "2024-01-05"
DISPATCH_WINDOW_END = "2024-01-04"
VERSION_AT = "2024-01-05 12:00:00"
INVENTORY_AS_OF = "2024-02-01"

GOLD_VIEWS = ("region_price_summary_v", "generation_mix_by_fuel_type_v",
              "top_10_generators_by_dispatch_volume_v")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_market_settings(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def dispatch_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "unit_dispatch_raw")


def demand_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "region_demand_raw")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "generator_snapshots")


def mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "mail_messages")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.build_history(snapshots(spark, tables_dir))


def _silver_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_unit_dispatch(dispatch_raw(spark, tables_dir))


def _silver_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_region_demand(demand_raw(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.enrich(_silver_dispatch(spark, tables_dir), _history(spark, tables_dir))


def _stored_silver(spark: SparkSession, raw: DataFrame, feed: loads.Feed, ws: str) -> DataFrame:
    path = f"{ws}/silver/{feed.name}"
    loads.load_silver(raw, path, feed)
    return loads.read_silver(spark, path, feed)


# ---- cleaning and silver -------------------------------------------------

def interval_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct interval text of both feeds with its timestamp and dispatch date, or nulls."""
    texts = (dispatch_raw(spark, tables_dir).select(F.col("interval_datetime").alias("interval_text"))
             .unionByName(demand_raw(spark, tables_dir).select(F.col("interval_datetime").alias("interval_text")))
             .distinct())
    t = parse_interval_time("interval_text")
    return texts.select("interval_text", t.alias("interval_datetime"), dispatch_date(t).alias("dispatch_date"))


def region_demand_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed demand rows with a valid time and region; no deduplication."""
    return clean_region_demand(demand_raw(spark, tables_dir)).select(*schemas.REGION_DEMAND_SILVER_COLUMNS)


def unit_dispatch_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed dispatch rows; none dropped, malformed times null."""
    return clean_unit_dispatch(dispatch_raw(spark, tables_dir)).select(*schemas.UNIT_DISPATCH_SILVER_COLUMNS)


def null_key_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed demand rows with a valid time and a non-null region, unchanged."""
    return keep_valid_keys(demand_raw(spark, tables_dir), "region_id")


def demand_grain_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed demand row per raw (time text, region), the newest delivery."""
    raw = demand_raw(spark, tables_dir)
    return dedupe_on_grain(raw, ["interval_datetime", "region_id"], DEMAND_SURVIVOR_ORDER).select(*raw.columns)


def silver_dispatch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver dispatch fact, stored partitioned by dispatch date and read back."""
    ws = new_workspace(spark, "silver-dispatch")
    return _stored_silver(spark, dispatch_raw(spark, tables_dir), loads.DISPATCH, ws)


def silver_demand_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver demand fact, stored partitioned by dispatch date and read back."""
    ws = new_workspace(spark, "silver-demand")
    return _stored_silver(spark, demand_raw(spark, tables_dir), loads.DEMAND, ws)


def null_measure_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver dispatch readings whose MW and availability are both present."""
    return drop_null_values(_silver_dispatch(spark, tables_dir), ["dispatch_mw", "availability_mw"])


def price_flag_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver price interval flagged at-cap and negative (1/0)."""
    flagged = price_flags(_silver_demand(spark, tables_dir))
    return flagged.select("interval_datetime", "region_id", "rrp", "at_price_cap", "negative_price")


def fuel_category_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fuel value of the dispatch feed with its report category."""
    fuels = dispatch_raw(spark, tables_dir).select("fuel_type").distinct()
    return fuels.select("fuel_type", fuel_category("fuel_type").alias("fuel_type_category"))


def dispatch_energy_mwh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver reading's energy in MWh."""
    return reports.dispatch_energy(_silver_dispatch(spark, tables_dir))


def dispatch_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed dispatch rows silver drops, with the reason, stored in a quarantine table."""
    path = f"{new_workspace(spark, 'quarantine')}/unit_dispatch_rejected"
    write_partitioned(rejected_rows(dispatch_raw(spark, tables_dir), "duid", "missing_duid"), path,
                      "ingestion_date")
    return read_table(spark, path).select(*schemas.UNIT_DISPATCH_BRONZE.fieldNames(), "reason")


def demand_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed price rows silver drops, with the reason, stored in a quarantine table."""
    path = f"{new_workspace(spark, 'quarantine')}/region_demand_rejected"
    write_partitioned(rejected_rows(demand_raw(spark, tables_dir), "region_id", "missing_region"), path,
                      "ingestion_date")
    return read_table(spark, path).select(*schemas.REGION_DEMAND_BRONZE.fieldNames(), "reason")


# ---- incremental loads -------------------------------------------------

def _incremental(spark: SparkSession, raw: DataFrame, feed: loads.Feed) -> DataFrame:
    ws = new_workspace(spark, f"incremental-{feed.name}")
    bronze, silver, index = f"{ws}/bronze/{feed.name}", f"{ws}/silver/{feed.name}", f"{ws}/index/{feed.name}"
    write_bronze(raw, bronze, many_days=True)
    loads.replay_loads(spark, bronze, silver, index, feed)
    return loads.read_silver(spark, silver, feed)


def incremental_silver_dispatch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver dispatch after applying every load date in order, each rebuilding only its dates."""
    return _incremental(spark, dispatch_raw(spark, tables_dir), loads.DISPATCH)


def incremental_silver_demand_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver demand after applying every load date in order, each rebuilding only its dates."""
    return _incremental(spark, demand_raw(spark, tables_dir), loads.DEMAND)


# ---- generator history ---------------------------------------------------

def snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per register copy: rows, null and repeated unit codes, and whether it is accepted."""
    return hist.validate_snapshots(snapshots(spark, tables_dir))


def generator_history_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest register copy as open versions, or nothing if that copy is rejected."""
    snaps = snapshots(spark, tables_dir)
    first = hist.validate_snapshots(snaps).orderBy("snapshot_date").limit(1).where("accepted")
    rows = snaps.join(F.broadcast(first.select("snapshot_date")), "snapshot_date")
    return hist.seed_history(rows)


def generator_history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full type-2 history, stored as a new table version and read back."""
    root = f"{new_workspace(spark, 'history')}/reference_generators_scd2"
    loads.store_history(_history(spark, tables_dir), root, "full")
    return read_latest_version(spark, root, schemas.GENERATOR_HISTORY)


def _latest_and_before(spark: SparkSession, tables_dir: str):
    latest, earlier = hist.latest_accepted(snapshots(spark, tables_dir))
    day = latest.agg(F.max("snapshot_date")).first()[0]
    return latest, hist.build_history(earlier), day


def generator_change_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit of the newest accepted copy, or open before it, as new/changed/deleted/unchanged."""
    latest, before, day = _latest_and_before(spark, tables_dir)
    changes = hist.classify_changes(before, latest)
    return changes.select("duid", "change_type", F.lit(day).cast("date").alias("snapshot_date"))


def generator_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions that merging the newest accepted copy closes and opens (none without one).

    A copy with no other before it seeds the history.
    """
    latest, before, day = _latest_and_before(spark, tables_dir)
    if day is None:
        return hist.merge_actions(before, latest, hist.OPEN_END).limit(0)
    if before.isEmpty():
        return hist.seed_history(latest).select(F.lit("opened").alias("action"), "*")
    return hist.checked_actions(before, latest, f"{day} 00:00:00")


def owner_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner changes between back-to-back versions."""
    return hist.owner_changes(_history(spark, tables_dir))


def history_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping version pairs (none for a sound history)."""
    return hist.overlapping_versions(_history(spark, tables_dir))


def current_generator_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of every unit still registered."""
    return hist.open_versions(_history(spark, tables_dir)).drop("effective_to")


def generator_version_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's version valid at the lookup instant."""
    return hist.versions_at(_history(spark, tables_dir), VERSION_AT)


# ---- enriched facts and audits -----------------------------------------

def enriched_dispatch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored point-in-time join of silver dispatch to the history, read back."""
    root = f"{new_workspace(spark, 'enriched')}/unit_dispatch_enriched"
    folder = loads.refresh_enriched(_silver_dispatch(spark, tables_dir), _history(spark, tables_dir), root,
                                    "refresh-0001")
    return read_table(spark, folder).select(*schemas.ENRICHED_COLUMNS)


def unmatched_dispatch_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with readings no version covers, with counts and the span of those readings."""
    flagged = point_in_time_join(_silver_dispatch(spark, tables_dir).select("duid", "interval_datetime"),
                                 _history(spark, tables_dir), [], matched_flag="_matched")
    return unmatched_units(flagged)


def affected_dispatch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, the silver dispatch dates it touches, with row counts."""
    return affected_dates(dispatch_raw(spark, tables_dir), "duid")


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files, covered intervals and age per load date of bronze dispatch."""
    return load_inventory(dispatch_raw(spark, tables_dir), INVENTORY_AS_OF)


def demand_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files, regions, covered intervals and age per load date of bronze demand."""
    return load_inventory(demand_raw(spark, tables_dir), INVENTORY_AS_OF, region_count=True)


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed dispatch rows by load date and days after their dispatch date."""
    return late_rows(dispatch_raw(spark, tables_dir))


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered in several files, first and kept values."""
    return corrections(dispatch_raw(spark, tables_dir))


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed, rejected, duplicate and kept dispatch rows per dispatch date."""
    return reconcile_bronze_silver(dispatch_raw(spark, tables_dir))


def dispatch_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated dispatch grain keys with their value versions and files."""
    return grain_check(dispatch_raw(spark, tables_dir), "duid",
                       ["region_id", "dispatch_mw", "availability_mw", "fuel_type"], "value_versions")


def demand_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated price grain keys with their price versions and files."""
    return grain_check(demand_raw(spark, tables_dir), "region_id", ["rrp"], "price_versions")


# ---- reports -------------------------------------------------------------

def region_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold report A over silver demand, published as region_price_summary_v."""
    publish_views(spark, {"region_price_summary_v": reports.region_price_summary(_silver_demand(spark, tables_dir))})
    return spark.table("region_price_summary_v")


def generation_mix_by_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold report B over silver dispatch, published as generation_mix_by_fuel_type_v."""
    publish_views(spark, {"generation_mix_by_fuel_type_v": reports.generation_mix(_silver_dispatch(spark, tables_dir))})
    return spark.table("generation_mix_by_fuel_type_v")


def top_generators_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold report C over the enriched facts, published as top_10_generators_by_dispatch_volume_v."""
    publish_views(spark, {"top_10_generators_by_dispatch_volume_v":
                          reports.top_generators(_enriched(spark, tables_dir))})
    return spark.table("top_10_generators_by_dispatch_volume_v")


def ordered_gold_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three gold reports as one pack, every line numbered in reading order."""
    return reports.report_pack(_silver_demand(spark, tables_dir), _silver_dispatch(spark, tables_dir), _enriched(spark, tables_dir))


def top_generators_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report C at one row per unit."""
    return reports.top_generators_per_unit(_enriched(spark, tables_dir))


def unit_dispatch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every generator group's energy, intervals, possible energy and capacity factor."""
    return reports.unit_dispatch_totals(_enriched(spark, tables_dir))


def regional_dispatch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed dispatch per region and fuel category next to the region total."""
    return reports.regional_dispatch_totals(_silver_dispatch(spark, tables_dir))


def daily_region_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report A per dispatch date and region."""
    return reports.daily_region_price_summary(_silver_demand(spark, tables_dir))


def daily_unit_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy per dispatch date and unit."""
    return reports.daily_unit_energy(_silver_dispatch(spark, tables_dir))


def region_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean and peak demand and mean scheduled generation per region, over silver demand."""
    return reports.region_demand_profile(_silver_demand(spark, tables_dir))


def region_supply_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals where scheduled generation fell short of demand, per region and dispatch date."""
    return reports.region_supply_shortfall(_silver_demand(spark, tables_dir))


def availability_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units dispatched above their availability per dispatch date, over silver dispatch."""
    return reports.availability_shortfall(_silver_dispatch(spark, tables_dir))


def price_spike_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units dispatching in each region during its price-cap intervals, over both silver facts."""
    return reports.price_spike_dispatch(_silver_demand(spark, tables_dir), _silver_dispatch(spark, tables_dir))


def unit_ramp_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest rise and fall between back-to-back readings per unit and dispatch date."""
    return reports.unit_ramp_rates(_silver_dispatch(spark, tables_dir))


def region_price_summary_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report A over the stored silver partitions of the query window only."""
    silver = _stored_silver(spark, demand_raw(spark, tables_dir), loads.DEMAND, new_workspace(spark, "window"))
    return reports.region_price_summary(reports.date_window(silver, WINDOW_START, WINDOW_END))


def generation_mix_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B over the stored silver partitions of the query window only."""
    silver = _stored_silver(spark, dispatch_raw(spark, tables_dir), loads.DISPATCH, new_workspace(spark, "window"))
    return reports.generation_mix(reports.date_window(silver, WINDOW_START, WINDOW_END))


def dispatch_date_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver dispatch limited to the window's partitions."""
    silver = _stored_silver(spark, dispatch_raw(spark, tables_dir), loads.DISPATCH, new_workspace(spark, "window"))
    return reports.date_window(silver, WINDOW_START, DISPATCH_WINDOW_END)


# ---- the script-style reports over landed rows --------------------------

def landed_flow_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed dispatch row joined to the newest register copy seeded as open versions."""
    snaps = snapshots(spark, tables_dir)
    newest = snaps.join(F.broadcast(snaps.agg(F.max("snapshot_date").alias("snapshot_date"))), "snapshot_date")
    return loads.enrich(clean_unit_dispatch(dispatch_raw(spark, tables_dir)), hist.seed_history(newest))


def landed_region_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report A straight from landed rows with a valid time and region; repeats count."""
    return reports.region_price_summary(clean_region_demand(demand_raw(spark, tables_dir)))


def landed_generation_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B straight from every landed dispatch row."""
    return reports.generation_mix(dispatch_raw(spark, tables_dir))


def landed_top_generators_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report C from the script-style enriched rows."""
    return reports.top_generators(landed_flow_enriched(spark, tables_dir))


# ---- landing files and mailbox -----------------------------------------

def dated_landing_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed dispatch rows stored as one CSV per trading day in YYYY/MM/DD folders."""
    raw = dispatch_raw(spark, tables_dir).withColumn("_day", day_from_path(F.col("source_file_name")))
    root = f"{new_workspace(spark, 'landing')}"
    return write_dated_landing(raw, root, "unit_dispatch", DISPATCH_FILE_NAME, "_day",
                               schemas.UNIT_DISPATCH_CSV.fieldNames())


def gold_views_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three gold views over stored silver and enriched tables, with their row counts."""
    ws = new_workspace(spark, "gold")
    demand = _stored_silver(spark, demand_raw(spark, tables_dir), loads.DEMAND, ws)
    dispatch = _stored_silver(spark, dispatch_raw(spark, tables_dir), loads.DISPATCH, ws)
    hroot = f"{ws}/history"
    loads.store_history(_history(spark, tables_dir), hroot, "full")
    history = read_latest_version(spark, hroot, schemas.GENERATOR_HISTORY)
    enriched = read_table(spark, loads.refresh_enriched(dispatch, history, f"{ws}/enriched", "refresh-0001", stored=True))
    publish_views(spark, {
        "region_price_summary_v": reports.region_price_summary(demand),
        "generation_mix_by_fuel_type_v": reports.generation_mix(dispatch),
        "top_10_generators_by_dispatch_volume_v": reports.top_generators(enriched),
    })
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"),
                                                                             "row_count") for v in GOLD_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
