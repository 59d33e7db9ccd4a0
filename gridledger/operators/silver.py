"""Bronze -> silver facts: typed, keyed, one row per grain key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.cleaning import (
    DEMAND_MEASURES,
    cast_measures,
    clean_unit_dispatch,
    type_interval,
)
from gridledger.operators.dedupe import (
    DEMAND_SURVIVOR_ORDER,
    DISPATCH_SURVIVOR_ORDER,
    dedupe_on_grain,
)
from gridledger.schemas import REGION_DEMAND_SILVER_COLUMNS, UNIT_DISPATCH_SILVER_COLUMNS

# Grain keys, led by the partition column so deduplication sorts in write order.
DISPATCH_GRAIN = ("dispatch_date", "interval_datetime", "duid")
DEMAND_GRAIN = ("dispatch_date", "interval_datetime", "region_id")
LINEAGE_COLUMNS = ("ingestion_date", "ingested_at", "source_file_name")


def _keep_valid_after(typed: DataFrame, key: str, grain, order, range_partition: bool) -> DataFrame:
    """Deduplicates rows with a non-null ``key``, then keeps those with a valid time.

    Dropping invalid times after the deduplication, by a flag that is not a
    grain key, keeps the optimizer from pushing the check below the projection
    that parses the time, which would parse every row twice. Rows without a
    valid time group on their own and are dropped.

    With ``range_partition`` the deduplicated rows are then range-partitioned
    on the grain, so a write partitioned by dispatch date gets contiguous
    ranges and few files per date. This comes after the deduplication's own
    hash shuffle, which cuts a hot key to one row per input split first; a
    range partitioner could not split a single hot key.
    """
    rows = (typed.where(F.col(key).isNotNull())
            .withColumn("_valid_time", F.col("interval_datetime").isNotNull()))
    kept = dedupe_on_grain(rows, grain, order).where("_valid_time")
    return kept.repartitionByRange(*grain) if range_partition else kept


def silver_unit_dispatch(bronze: DataFrame, keep_lineage: bool = False,
                         range_partition: bool = False) -> DataFrame:
    """One dispatch row per (interval, unit): valid time, non-null unit, newest delivery."""
    rows = _keep_valid_after(clean_unit_dispatch(bronze), "duid", DISPATCH_GRAIN, DISPATCH_SURVIVOR_ORDER,
                             range_partition)
    cols = UNIT_DISPATCH_SILVER_COLUMNS + (LINEAGE_COLUMNS if keep_lineage else ())
    return rows.select(*cols)


def silver_region_demand(bronze: DataFrame, keep_lineage: bool = False,
                         range_partition: bool = False) -> DataFrame:
    """One price row per (interval, region): valid time, non-null region, newest delivery."""
    typed = type_interval(cast_measures(bronze, DEMAND_MEASURES))
    rows = _keep_valid_after(typed, "region_id", DEMAND_GRAIN, DEMAND_SURVIVOR_ORDER, range_partition)
    cols = REGION_DEMAND_SILVER_COLUMNS + (LINEAGE_COLUMNS if keep_lineage else ())
    return rows.select(*cols)
