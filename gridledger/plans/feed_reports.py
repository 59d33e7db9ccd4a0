"""Reports that follow the feeds up: gaps, disagreements with the register, restated prices and revenue.

Each query takes ``(spark, tables_dir)``, like those in ``queries``; the
functions above them take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.config import INTERVAL_MINUTES
from gridledger.functions.measures import exact, exact_sum, nan_to_null
from gridledger.operators.dedupe import DEMAND_SURVIVOR_ORDER, dedupe_on_grain
from gridledger.operators.joins import point_in_time_join
from gridledger.operators.silver import silver_unit_dispatch
from gridledger.plans import loads, queries

# Up to so many prices (some 200 MB in memory) are sent to every task, so the far more numerous readings stay where they are.
PRICES_SENT = 2_000_000


def reading_gaps(readings: DataFrame, series: str, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Per series, each run of missing readings between two that are there: its first and last time and its length.

    A series has at most one reading per interval of the calendar, so its window stays small.
    """
    in_order = Window.partitionBy(series).orderBy("interval_datetime")
    seconds = 60 * minutes
    at = F.unix_timestamp("interval_datetime")
    pairs = readings.select(F.col(series).alias("series_id"), at.alias("_at"), F.lead(at).over(in_order).alias("_next"))
    gaps = pairs.withColumn("missing_count", F.ceil((F.col("_next") - F.col("_at")) / seconds).cast("long") - 1)
    return gaps.where("missing_count > 0").select(
        "series_id", F.timestamp_seconds(F.col("_at") + seconds).alias("gap_start"),
        F.timestamp_seconds(F.col("_at") + F.col("missing_count") * seconds).alias("gap_end"), "missing_count")


def register_conflicts(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Readings whose fuel or region differs from the register version valid at their time, counted per pair of values."""
    versions = history.withColumnsRenamed({"fuel_type": "register_fuel_type", "region_id": "register_region_id"})
    joined = point_in_time_join(readings, versions, ["register_fuel_type", "register_region_id"], matched_flag="_matched")
    same = F.col("fuel_type").eqNullSafe(F.col("register_fuel_type")) & F.col("region_id").eqNullSafe(F.col("register_region_id"))
    return joined.where(F.col("_matched") & ~same).groupBy(
        "duid", F.col("fuel_type").alias("feed_fuel_type"), "register_fuel_type",
        F.col("region_id").alias("feed_region_id"), "register_region_id").agg(
        F.count(F.lit(1)).alias("reading_count"), F.min("interval_datetime").alias("first_interval"), F.max("interval_datetime").alias("last_interval"))


def spot_revenue(enriched: DataFrame, demand: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Per owner, region and fuel: energy and revenue of the readings that have a value and a price, and the mean price earned.

    The price is that of the reading's interval and region, which is also the
    join key, so that a large region spreads over its intervals where there are too many prices to send.
    """
    prices = demand.select("interval_datetime", "region_id", nan_to_null("rrp").alias("_price"))
    rows = enriched.join(loads.sent_if_small(prices, PRICES_SENT), ["interval_datetime", "region_id"], "left").withColumn("_mw", nan_to_null("dispatch_mw"))
    priced = F.col("_mw").isNotNull() & F.col("_price").isNotNull()
    sums = rows.groupBy("owner", "region_id", "fuel_type").agg(
        (exact_sum(F.when(priced, F.col("_mw"))) * minutes / 60).cast("double").alias("energy_mwh"),
        (F.sum(F.when(priced, F.col("_mw") * F.col("_price"))) * minutes / 60).alias("revenue"),
        F.count_if(priced).alias("priced_count"), F.count_if(~priced).alias("unpriced_count"))
    return sums.select("owner", "region_id", "fuel_type", "energy_mwh", "revenue",
                       F.when(F.col("energy_mwh") > 0, F.col("revenue") / F.col("energy_mwh")).alias("average_price"), "priced_count", "unpriced_count")


def curtailment(readings: DataFrame, demand: DataFrame, minutes: int = INTERVAL_MINUTES, fuels: tuple[str, ...] = ("WIND", "SOLAR_UTILITY")) -> DataFrame:
    """Per region, fuel and day: the energy that wind and solar could give, the part not dispatched, and of that the part at negative prices.

    Only readings with both measures count. Prices join after the readings are summed by region and interval.
    """
    available, dispatched = exact("availability_mw"), exact("dispatch_mw")
    usable = readings.where(F.col("fuel_type").isin(*fuels) & available.isNotNull() & dispatched.isNotNull())
    groups = ["region_id", "fuel_type", "dispatch_date"]
    sums = usable.groupBy(*groups, "interval_datetime").agg(F.sum(available).alias("_available"), F.sum(F.greatest(available - dispatched, F.lit(0))).alias("_curtailed"))
    negative = demand.where(nan_to_null("rrp") < 0).select("region_id", "interval_datetime", F.lit(True).alias("_negative"))
    priced = sums.join(negative, ["region_id", "interval_datetime"], "left")

    def mwh(mw: Column) -> Column:
        return F.coalesce(F.sum(mw), F.lit(0)).cast("double") * minutes / 60

    return priced.groupBy(*groups).agg(mwh(F.col("_available")).alias("available_mwh"), mwh(F.col("_curtailed")).alias("curtailed_mwh"),
                                       mwh(F.when(F.col("_negative"), F.col("_curtailed"))).alias("negative_price_curtailed_mwh"))


def price_restatements(raw: DataFrame) -> DataFrame:
    """Per load date, dispatch date and region: intervals a load added or revised, and the day's mean price before and after.

    Silver keeps the newest load's row of an interval, so the rows that each load
    contributes are compared with the load before; running sums over a day's
    few loads then give its state after each. No state is computed anew.
    """
    typed = newest_by_load(raw).withColumn("_price", exact(nan_to_null("rrp")))
    interval = Window.partitionBy("interval_datetime", "region_id").orderBy("ingestion_date")
    steps = typed.select("ingestion_date", "dispatch_date", "region_id", "_price", F.lag("_price").over(interval).alias("_old"),
                         (F.row_number().over(interval) == 1).alias("_added"))
    loads = steps.groupBy("ingestion_date", "dispatch_date", "region_id").agg(
        F.count_if("_added").alias("added_count"),
        F.count_if(~F.col("_added") & ~F.col("_price").eqNullSafe(F.col("_old"))).alias("revised_count"),
        (F.coalesce(F.sum("_price"), F.lit(0)) - F.coalesce(F.sum("_old"), F.lit(0))).alias("_sum"),
        (F.count("_price") - F.count("_old")).alias("_prices"))
    so_far = Window.partitionBy("dispatch_date", "region_id").orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, 0)
    states = loads.withColumns({"interval_count": F.sum("added_count").over(so_far), "_sum_after": F.sum("_sum").over(so_far), "_prices_after": F.sum("_prices").over(so_far)})

    def mean(total, count):
        return F.when(count > 0, total.cast("double") / count)

    return states.where("added_count + revised_count > 0").select(
        "ingestion_date", "dispatch_date", "region_id", "added_count", "revised_count", "interval_count",
        mean(F.col("_sum_after") - F.col("_sum"), F.col("_prices_after") - F.col("_prices")).alias("previous_avg_rrp"),
        mean(F.col("_sum_after"), F.col("_prices_after")).alias("avg_rrp"))


def newest_by_load(raw: DataFrame) -> DataFrame:
    """One row per load date, interval and region: what silver would keep of that load alone."""
    newest = dedupe_on_grain(raw, ["ingestion_date", "interval_datetime", "region_id"], DEMAND_SURVIVOR_ORDER)
    typed = queries.clean_region_demand(newest)
    return typed.select("ingestion_date", "interval_datetime", "dispatch_date", "region_id", "rrp")


def feed_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-minute readings missing from each unit's and each region's silver series."""
    dispatch = reading_gaps(silver_unit_dispatch(queries.dispatch_raw(spark, tables_dir)), "duid")
    demand = reading_gaps(queries.silver_demand_with_mailbox(spark, tables_dir), "region_id")
    return dispatch.select(F.lit("unit_dispatch").alias("feed"), "*").union(demand.select(F.lit("region_demand"), "*"))


def feed_register_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the dispatch feed and the generator register disagree on a unit's fuel or region."""
    return register_conflicts(silver_unit_dispatch(queries.dispatch_raw(spark, tables_dir)), queries.generator_history_build(spark, tables_dir))


def owner_spot_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The energy each owner dispatched, valued at the regional price of its interval."""
    return spot_revenue(queries.enriched_dispatch_refresh(spark, tables_dir), queries.silver_demand_with_mailbox(spark, tables_dir))


def daily_price_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each load changed the daily regional prices already reported."""
    return price_restatements(queries.demand_raw(spark, tables_dir))


def renewable_curtailment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind and solar energy available but not dispatched, per region and day, and how much of it at negative prices."""
    return curtailment(silver_unit_dispatch(queries.dispatch_raw(spark, tables_dir)), queries.silver_demand_with_mailbox(spark, tables_dir))
