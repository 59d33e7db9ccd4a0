"""Queries that run the warehouse's own jobs on the feed tables: publishing, partial refreshes and withdrawn loads.

Each takes ``(spark, tables_dir)``, keeps its tables in a fresh folder laid out as the daily
run's, and returns what it reads back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.operators import history as hist
from gridledger.plans import loads, pipeline, queries
from gridledger.plans.ledger import sync_silver
from gridledger.session import new_workspace
from gridledger.sources.catalog import warehouse_inventory
from gridledger.sources.tables import overwrite_table, write_bronze, write_version

SILVER = {loads.DISPATCH: "unit_dispatch_interval", loads.DEMAND: "region_demand_interval"}


def new_layout(spark: SparkSession, name: str) -> pipeline.Layout:
    folder = new_workspace(spark, name)
    return pipeline.Layout(landing=f"{folder}/landing", tables=f"{folder}/tables")


def load_rows(spark: SparkSession, layout: pipeline.Layout, feed: loads.Feed, raw: DataFrame) -> list:
    """Adds whole load dates to bronze and brings silver in line; returns the dispatch dates rebuilt."""
    bronze = layout.table("bronze", f"{feed.name}_raw")
    write_bronze(raw, bronze, many_days=True)
    return sync_silver(spark, bronze, layout.table("silver", SILVER[feed]), layout.ledger(feed), feed)


def latest_load(raw: DataFrame, before: dt.date | None = None) -> dt.date | None:
    rows = raw if before is None else raw.where(F.col("ingestion_date") < F.lit(before))
    return rows.agg(F.max("ingestion_date")).first()[0]


def warehouse_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills all layers, publishes them in the catalog and counts their rows by name in another session."""
    layout, copies = new_layout(spark, "warehouse"), queries.snapshots(spark, tables_dir)
    load_rows(spark, layout, loads.DISPATCH, queries.dispatch_raw(spark, tables_dir))
    load_rows(spark, layout, loads.DEMAND, queries.demand_raw(spark, tables_dir))
    newest = copies.join(copies.agg(F.max("snapshot_date").alias("snapshot_date")), "snapshot_date", "left_semi")
    overwrite_table(newest.select(*schemas.GENERATOR_REGISTER_CSV.fieldNames()), layout.table("bronze", "reference_generators_raw"))
    write_version(hist.build_history(copies), layout.history, "all-copies")
    pipeline.refresh_enriched_incrementally(spark, layout)
    pipeline.publish(spark, layout)
    return warehouse_inventory(spark)


def enriched_partition_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table after a run that takes in the newest load and all held-up register copies.

    ``rewritten`` tells whether the run had to rewrite the reading's dispatch date.
    """
    layout, raw, copies = new_layout(spark, "partition-refresh"), queries.dispatch_raw(spark, tables_dir), queries.snapshots(spark, tables_dir)
    newest = F.lit(latest_load(raw))
    earliest = copies.join(hist.accepted_copies(copies).where("copy_no = 0"), "snapshot_date", "left_semi")
    load_rows(spark, layout, loads.DISPATCH, raw.where(F.col("ingestion_date") < newest))
    write_version(hist.build_history(earliest), layout.history, "copy-1")
    pipeline.refresh_enriched_incrementally(spark, layout)

    load_rows(spark, layout, loads.DISPATCH, raw.where(F.col("ingestion_date") == newest))
    write_version(hist.build_history(copies), layout.history, "copy-2")
    dates = pipeline.refresh_enriched_incrementally(spark, layout)
    rewritten = F.lit(True) if dates is None else F.col("dispatch_date").isin(dates)
    return pipeline.read_enriched(spark, layout).withColumn("rewritten", rewritten)


def load_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings that silver had from the second-newest load, and what takes their place once it is withdrawn."""
    layout, raw = new_layout(spark, "withdrawal"), queries.dispatch_raw(spark, tables_dir)
    load_rows(spark, layout, loads.DISPATCH, raw)
    write_version(queries._history(spark, tables_dir), layout.history, "all-copies")
    pipeline.refresh_enriched_incrementally(spark, layout)
    newest = latest_load(raw)
    return pipeline.withdraw_load(spark, layout, latest_load(raw, newest) or newest)
