"""Silver loads (full and incremental) and the enriched refresh.

Bronze is partitioned by load date and silver by dispatch date; late rows and
corrections arrive in later loads for earlier dispatch dates. An incremental
load therefore rebuilds the dispatch dates a new load touches, from every
bronze row of those dates. To read only the bronze partitions that hold such
rows, each load records its (load date, dispatch date, rows) pairs in a small
load index; the rebuild prunes bronze to the load dates the index names for the
affected dispatch dates. Most readings of those dates did not come again, so their silver
rows are kept and only the others are chosen anew from bronze (``renewed_silver``).
A load that is applied again, or that follows one that stopped part-way, rebuilds its
dates from bronze alone, which keeps reruns and restarts exact.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.operators.history import history_differences
from gridledger.operators.joins import point_in_time_join
from gridledger.operators.quality import affected_dates
from gridledger.operators.silver import silver_region_demand, silver_unit_dispatch
from gridledger.operators.cleaning import keep_valid_keys
from gridledger.session import shared_root
from gridledger.sources.csv import read_csv_declared, stamp_from_manifest, stamp_lineage
from gridledger.sources.tables import (
    empty_partition,
    list_children,
    make_folder,
    overwrite_table,
    path_exists,
    read_table,
    write_bronze,
    write_partitioned,
    write_silver,
    write_version,
)


@dataclass(frozen=True)
class Feed:
    """How one fact feed goes from bronze to silver."""

    name: str
    key: str
    bronze_schema: object
    silver_schema: object
    to_silver: object

    def silver(self, bronze: DataFrame, range_partition: bool = False) -> DataFrame:
        return self.to_silver(bronze, range_partition=range_partition)


DISPATCH = Feed("unit_dispatch", "duid", schemas.UNIT_DISPATCH_BRONZE, schemas.UNIT_DISPATCH_SILVER,
                silver_unit_dispatch)
DEMAND = Feed("region_demand", "region_id", schemas.REGION_DEMAND_BRONZE, schemas.REGION_DEMAND_SILVER,
              silver_region_demand)


def load_landing_files(spark: SparkSession, landing_root: str, relative_paths: list[str], schema,
                       bronze_path: str, manifest: DataFrame | None = None, ingestion_date=None) -> None:
    """Loads landing CSV files into a bronze table with lineage, replacing the load dates they carry.

    Files are read with the declared ``schema`` (a header that names other
    columns fails the load). The load clock is the file's recorded one from
    ``manifest``, else ``ingestion_date``, else today.
    """
    rows = read_csv_declared(spark, [f"{landing_root}/{p}" for p in relative_paths], schema)
    if manifest is not None:
        stamped = stamp_from_manifest(rows, landing_root, manifest, ingestion_date)
    else:
        stamped = stamp_lineage(rows, landing_root, ingestion_date)
    write_bronze(stamped.select(*schema.fieldNames(), "ingestion_date", "source_file_name", "ingested_at"),
                 bronze_path)


def load_register_file(spark: SparkSession, csv_path: str, bronze_path: str) -> None:
    """Replaces the bronze generator table with the register copy at ``csv_path``."""
    overwrite_table(read_csv_declared(spark, csv_path, schemas.GENERATOR_REGISTER_CSV), bronze_path)


def load_silver(bronze: DataFrame, silver_path: str, feed: Feed, index_path: str | None = None) -> None:
    """Full load: every bronze row to silver, range-partitioned so each task writes few files.

    With ``index_path`` it also records the load index, so later incremental
    loads can find every load date holding rows of a dispatch date.
    """
    if index_path is not None:
        write_partitioned(affected_dates(bronze, feed.key), index_path, "ingestion_date")
    write_silver(feed.silver(bronze, range_partition=True), silver_path)


def distinct_dates(df: DataFrame, col: str) -> list:
    """Distinct dates of a small frame (load or dispatch dates, bounded by the calendar)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


# Up to so many readings that came late (some 200 MB in memory) are sent to every task.
KEYS_SENT = 2_000_000


def dates_with_few_arrivals(spark: SparkSession, arrived: DataFrame, silver_path: str, known: list, feed: Feed) -> list:
    """Those of the ``known`` dispatch dates that got fewer rows than silver holds of them, and no more than can be sent to every task in all.

    A day's first readings often come with the load of the day before, so its own load brings nearly all
    of an already known date. Such a date must not keep the others from being renewed in part.
    """
    day = F.left("interval_datetime", F.lit(10)).alias("day")
    came = arrived.where(day.isin([str(d) for d in known])).groupBy(day).agg(F.count("*").alias("came"), F.lit(0).alias("held"))
    silver = read_silver(spark, silver_path, feed).where(F.col("dispatch_date").isin(known))
    held = silver.groupBy(F.col("dispatch_date").cast("string")).agg(F.lit(0), F.count("*"))
    counts = came.union(held).groupBy("day").agg(F.sum("came").alias("came"), F.sum("held").alias("held")).where("came < held").collect()
    few, sent = [], 0
    for row in sorted(counts, key=lambda r: r["came"]):
        sent += row["came"]
        if sent <= KEYS_SENT:
            few.append(row["day"])
    return [d for d in known if str(d) in few]


def renewed_silver(spark: SparkSession, rows: DataFrame, arrived: DataFrame | None, silver_path: str,
                   touched: list, feed: Feed) -> DataFrame:
    """The ``touched`` dispatch dates of silver, from the bronze ``rows`` of every load that holds some of them.

    ``arrived`` are those of the rows that silver has not taken in yet. On dates that got only a few
    of them, silver rows of other readings are kept, and only the readings that came are deduplicated.
    All other dates, and every date without ``arrived``, are built from bronze.
    """
    stored = set(list_children(spark, silver_path))
    known = [d for d in touched if f"dispatch_date={d}" in stored]
    key, day = ["interval_datetime", feed.key], F.left("interval_datetime", F.lit(10))
    few = dates_with_few_arrivals(spark, arrived, silver_path, known, feed) if arrived is not None and known else []
    kept = None
    if few:
        shared_root(spark)  # a local session without a checkpoint folder gets one here
        came = keep_valid_keys(arrived.where(day.isin([str(d) for d in few])), feed.key).select(*key).distinct().checkpoint()
        whole = day.isin([str(d) for d in touched if d not in few])
        marked = rows.join(F.broadcast(came.withColumn("_came", F.lit(True))), key, "left")
        rows = marked.where(F.col("_came") | whole).drop("_came")
        times = came.withColumn("interval_datetime", F.col("interval_datetime").cast("timestamp"))
        silver = read_silver(spark, silver_path, feed).where(F.col("dispatch_date").isin(few))
        kept = silver.join(F.broadcast(times), key, "left_anti")
    built = feed.silver(rows).where(F.col("dispatch_date").isin(touched)).hint("rebalance", "dispatch_date")
    return built if kept is None else built.unionByName(kept)


def incremental_silver_load(spark: SparkSession, bronze_path: str, silver_path: str, index_path: str,
                            ingestion_date, feed: Feed) -> list:
    """Brings silver up to date with one load date of bronze; returns the dispatch dates rebuilt.

    1. Take the dispatch dates the load touches now, or touched when it was last
       applied, and the load dates that hold rows of those dispatch dates.
    2. Renew those dispatch dates from the pruned bronze scan, replacing only
       their silver partitions; other dates keep their rows. A date that has no
       rows any more is emptied. Markers beside the index tell of loads that began and did not end.
    3. Record the load's (load date, dispatch date, rows) pairs in the index,
       replacing that load date's entry. Coming last, the entry also says that
       silver holds the load. There is one pair per dispatch date, a handful.
    """
    bronze = read_table(spark, bronze_path, feed.bronze_schema)
    day = F.lit(ingestion_date).cast("date")
    batch_index = affected_dates(bronze.where(F.col("ingestion_date") == day), feed.key)
    entries = batch_index.collect()
    held = {e["dispatch_date"] for e in entries}
    known = read_table(spark, index_path) if path_exists(spark, index_path) else batch_index.limit(0)
    before = set(distinct_dates(known.where(F.col("ingestion_date") == day), "dispatch_date"))
    touched = sorted(held | before)
    if not touched:
        return []
    others = (known.where(F.col("dispatch_date").isin(touched) & (F.col("ingestion_date") != day))
              .select("ingestion_date", "dispatch_date").distinct().collect())
    rows = bronze.where((F.col("ingestion_date") == day) | F.col("ingestion_date").isin(sorted({r[0] for r in others})))
    begun, ended = f"{index_path}/_begun", f"{index_path}/_ended"
    stopped = set(list_children(spark, begun)) - set(list_children(spark, ended))
    arrived = None if before or stopped else bronze.where(F.col("ingestion_date") == day)
    renewed = renewed_silver(spark, rows, arrived, silver_path, touched, feed)
    make_folder(spark, f"{begun}/{ingestion_date}-{uuid.uuid4().hex[:12]}")
    write_silver(renewed, silver_path)
    for gone in before - held - {r[1] for r in others}:
        empty_partition(read_table(spark, silver_path), silver_path, "dispatch_date", gone)
    if entries:
        write_partitioned(spark.createDataFrame(entries, batch_index.schema), index_path, "ingestion_date")
    else:
        empty_partition(known, index_path, "ingestion_date", ingestion_date)
    for name in list_children(spark, begun):
        if name.startswith(f"{ingestion_date}-"):
            make_folder(spark, f"{ended}/{name}")
    return touched


def replay_loads(spark: SparkSession, bronze_path: str, silver_path: str, index_path: str,
                 feed: Feed) -> list:
    """Applies every load date of bronze in ascending order, one incremental load each."""
    days = distinct_dates(read_table(spark, bronze_path, feed.bronze_schema), "ingestion_date")
    for d in days:
        incremental_silver_load(spark, bronze_path, silver_path, index_path, d, feed)
    return days


def read_silver(spark: SparkSession, silver_path: str, feed: Feed) -> DataFrame:
    """The silver table in its declared column order (empty if never written)."""
    if not path_exists(spark, silver_path):
        return spark.createDataFrame([], feed.silver_schema)
    return read_table(spark, silver_path).select(*feed.silver_schema.fieldNames())


ENRICHED_ATTRIBUTES = ("station_name", "fuel_type", "owner", "registered_capacity_mw")


def enrich(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each silver reading with the generator version valid at its time; unmatched readings
    keep null attributes. Region comes from the reading, fuel from the version."""
    joined = point_in_time_join(facts.drop("fuel_type"), history, ENRICHED_ATTRIBUTES)
    return joined.select(*schemas.ENRICHED_COLUMNS)


# A history of up to so many versions (some 100 MB in memory) is sent to every task, so the readings stay where they are.
VERSIONS_SENT = 500_000


def sent_if_small(rows: DataFrame, most: int = VERSIONS_SENT) -> DataFrame:
    """A history or another small table, marked to be sent to every task unless it has too many rows."""
    return F.broadcast(rows) if rows.count() <= most else rows


def _enriched_for_write(facts: DataFrame, history: DataFrame, stored: bool = False) -> DataFrame:
    """The enriched rows, laid out so that a write partitioned by dispatch date makes few files.

    Readings are gathered by date before the attributes widen them, and not at all if they are
    ``stored`` that way. Only a history too large to send is joined first, as that join
    scatters the dates. Adaptive execution splits a date too large for one task and joins small ones.
    """
    if history.count() > VERSIONS_SENT:
        return enrich(facts, history).hint("rebalance", "dispatch_date")
    return enrich(facts if stored else facts.hint("rebalance", "dispatch_date"), F.broadcast(history))


def refresh_enriched(facts: DataFrame, history: DataFrame, enriched_root: str, version: str, stored: bool = False) -> str:
    """Stores the enriched join in full as a new version; reports read the newest committed one.

    The previous version stays readable until this write commits. Facts read from ``stored``
    silver already lie together by date and are not shuffled again.
    """
    folder = f"{enriched_root}/{version}"
    (_enriched_for_write(facts, history, stored).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("dispatch_date").parquet(folder))
    return folder


def refresh_enriched_dates(facts: DataFrame, history: DataFrame, enriched_path: str, dates: list | None) -> None:
    """Rewrites the enriched table's partitions for ``dates`` (every date when None) from stored silver ``facts``.

    The fact scan is pruned to those dispatch dates; other partitions keep
    their rows, which stay right as long as neither their facts nor the
    versions valid at their times changed.
    """
    rows = facts if dates is None else facts.where(F.col("dispatch_date").isin(sorted(dates)))
    write_partitioned(_enriched_for_write(rows, history, stored=True), enriched_path, "dispatch_date")


def dates_with_new_attributes(facts: DataFrame, before: DataFrame, after: DataFrame) -> list:
    """The dispatch dates with a reading that another history gives other attributes.

    Units that did not change are not joined, and dates before the first change are not read.
    """
    changed = history_differences(before, after, ENRICHED_ATTRIBUTES)
    start = changed.agg(F.min("effective_from").cast("date")).first()[0]
    if start is None:
        return []
    readings = facts.where(F.col("dispatch_date") >= F.lit(start)).select("duid", "interval_datetime", "dispatch_date")
    within = ((readings["duid"] == changed["duid"]) & (F.col("interval_datetime") >= F.col("effective_from")) & (F.col("interval_datetime") < F.col("effective_to")))
    return distinct_dates(readings.join(changed, within, "left_semi"), "dispatch_date")


def store_history(history: DataFrame, history_root: str, version: str) -> str:
    """Stores a history as a new version; an already committed version is left as it is."""
    return write_version(history, history_root, version)
