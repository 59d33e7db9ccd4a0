"""Grain checks, load audits and inventories over landed and silver rows.

All are grouped aggregations with map-side partial aggregation; none pulls
rows to the driver. Distinct counts of structs treat null fields as equal
values and NaN as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.time import dispatch_date, parse_interval_time
from gridledger.operators.dedupe import DISPATCH_SURVIVOR_ORDER, survivor_key


def _with_time(raw: DataFrame) -> DataFrame:
    t = parse_interval_time("interval_datetime")
    return raw.withColumn("_t", t).withColumn("_d", dispatch_date("_t"))


# Aggregations below keep rows without a valid time in their own groups and
# drop those groups afterwards by this aggregate flag. Filtering on the time
# itself would be pushed below the projection that parses it, so each row
# would be parsed twice; an aggregate cannot be pushed down.
def _valid() -> F.Column:
    return F.max(F.col("_t").isNotNull()).alias("_valid")


def grain_check(raw: DataFrame, key: str, compared: Sequence[str], versions_name: str) -> DataFrame:
    """Grain keys (valid time, non-null ``key``) held by more than one landed row, with how many
    distinct value combinations and files they come in.

    A plain count finds the repeated keys; only their rows are compared."""
    rows = _with_time(raw).where(F.col(key).isNotNull())
    repeated = rows.groupBy("_t", key).agg(F.count(F.lit(1)).alias("_n"), _valid()).where("_valid and _n > 1")
    return (rows.join(repeated, ["_t", key], "left_semi").groupBy(F.col("_t").alias("interval_datetime"), key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*compared)).alias(versions_name),
        F.count_distinct("source_file_name").alias("file_count")))


def load_inventory(raw: DataFrame, as_of: str, region_count: bool = False) -> DataFrame:
    """Per load date: rows, files, (regions), earliest and latest valid interval, age in days."""
    rows = _with_time(raw)
    extra = [F.count_distinct("region_id").alias("region_count")] if region_count else []
    return rows.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file_name").alias("file_count"),
        *extra,
        F.min("_t").alias("min_interval"),
        F.max("_t").alias("max_interval"),
    ).withColumn("age_days", F.datediff(F.lit(as_of).cast("date"), F.col("ingestion_date")))


def late_rows(raw: DataFrame) -> DataFrame:
    """Landed rows with a valid time counted by load date and days after their dispatch date."""
    rows = _with_time(raw)
    return (rows.groupBy("ingestion_date", F.datediff("ingestion_date", "_d").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("row_count"), _valid()).where("_valid").drop("_valid"))


def affected_dates(raw: DataFrame, key: str = "duid", by: Sequence[str] = ("ingestion_date",)) -> DataFrame:
    """(load date, dispatch date) pairs among rows silver accepts, with their row counts:
    the silver partitions each load, or whatever else `by` names, must rebuild."""
    rows = _with_time(raw).where(F.col(key).isNotNull())
    return (rows.groupBy(*by, F.col("_d").alias("dispatch_date")).agg(
        F.count(F.lit(1)).alias("row_count"), _valid()).where("_valid").drop("_valid"))


def corrections(raw: DataFrame) -> DataFrame:
    """Readings delivered in two or more files, with the first delivered and the kept value.

    Deliveries are ordered by load date, load time, file and measures, nulls before
    all numbers; the last one is the silver survivor. Readings whose files all have
    one name hash are set aside first, so few rows are ordered.
    """
    rows = _with_time(raw).where(F.col("duid").isNotNull())
    file = F.when(F.col("source_file_name").isNotNull(), F.xxhash64("source_file_name"))
    several = rows.groupBy("_t", "duid").agg(F.min(file).alias("_low"), F.max(file).alias("_high"), _valid()).where("_valid and _low <> _high")
    rows = rows.join(several, ["_t", "duid"], "left_semi")
    first_order = F.struct("ingestion_date", "ingested_at", "source_file_name", "dispatch_mw", "availability_mw")
    audit = rows.groupBy(F.col("_t").alias("interval_datetime"), "duid").agg(
        F.count_distinct("source_file_name").alias("file_count"),
        F.min_by("dispatch_mw", first_order).alias("first_dispatch_mw"),
        F.max_by("dispatch_mw", survivor_key(DISPATCH_SURVIVOR_ORDER)).alias("final_dispatch_mw"))
    return (audit.withColumn("changed", ~F.col("first_dispatch_mw").eqNullSafe(F.col("final_dispatch_mw"))))


def reconcile_bronze_silver(raw: DataFrame, key: str = "duid") -> DataFrame:
    """Per dispatch date (null for rows without a valid time): landed, rejected, duplicate and
    kept rows. Kept rows are the distinct (time, key) pairs, which is what silver holds."""
    rows = _with_time(raw)
    rejected = F.col("_t").isNull() | F.col(key).isNull()
    out = rows.groupBy(F.col("_d").alias("dispatch_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(rejected).alias("rejected_rows"),
        F.count_distinct("_t", key).alias("silver_rows"))
    return out.select("dispatch_date", "raw_rows", "rejected_rows",
                      (F.col("raw_rows") - F.col("rejected_rows") - F.col("silver_rows")).alias("duplicate_rows"),
                      "silver_rows")


def unmatched_units(enriched_flagged: DataFrame, flag: str = "_matched") -> DataFrame:
    """Units with readings that matched no version, with counts and the span of those readings."""
    unmatched = ~F.col(flag)
    return (enriched_flagged.groupBy("duid").agg(
        F.count_if(unmatched).alias("unmatched_rows"),
        F.count_if(F.col(flag)).alias("matched_rows"),
        F.min(F.when(unmatched, F.col("interval_datetime"))).alias("first_unmatched"),
        F.max(F.when(unmatched, F.col("interval_datetime"))).alias("last_unmatched"))
        .where(F.col("unmatched_rows") > 0))
