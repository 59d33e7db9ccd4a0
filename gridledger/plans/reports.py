"""The gold reports and the tables behind them.

Each report is one partial + final aggregation over silver or enriched facts;
only the small aggregated result reaches a window or a top-k. They take their
input as given (deduplicated silver, or landed rows for the script-style
variants), so the same code serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.config import INTERVAL_MINUTES, PRICE_CAP
from gridledger.functions.categories import fuel_category
from gridledger.functions.measures import (
    capacity_factor_pct,
    energy_mwh,
    exact,
    exact_avg,
    exact_sum,
    max_possible_mwh,
    nan_to_null,
    percent,
    round_half_up,
    share_pct,
)
from gridledger.operators.aggregates import (
    conditional_counts,
    group_stats,
    partition_total,
    sum_by_category,
    top_k,
)

UNIT_GROUP = ("duid", "station_name", "owner", "fuel_type", "region_id", "registered_capacity_mw")


def _price_aggregates(cap: float):
    rrp = nan_to_null("rrp")
    return group_stats("rrp") + conditional_counts({
        "count_intervals_at_price_cap": rrp >= F.lit(cap),
        "count_intervals_negative_price": rrp < 0,
    })


def region_price_summary(demand: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Per region: mean (2 places), minimum and maximum price, and counts of intervals at or
    above the cap and below zero. NaN counts as null; a null price counts in neither."""
    return demand.groupBy("region_id").agg(*_price_aggregates(cap))


def daily_region_price_summary(demand: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Report A per (dispatch_date, region), with the number of intervals."""
    return demand.groupBy("dispatch_date", "region_id").agg(
        *_price_aggregates(cap), F.count(F.lit(1)).alias("interval_count"))


def _category_sums(dispatch: DataFrame) -> DataFrame:
    """Exact dispatch sums per (region, fuel category) next to the region's exact total."""
    sums = sum_by_category(dispatch, ["region_id"], fuel_category("fuel_type"), "dispatch_mw",
                           "fuel_type_category", "_total")
    return partition_total(sums, ["region_id"], "_total", "_region_total")


def regional_dispatch_totals(dispatch: DataFrame) -> DataFrame:
    """Summed dispatch per (region, fuel category) next to the region's total.

    The window runs on the aggregated rows only (regions x categories).
    """
    return _category_sums(dispatch).select(
        "region_id", "fuel_type_category", F.col("_total").cast("double").alias("total_dispatch_mw"),
        F.col("_region_total").cast("double").alias("region_total_dispatch_mw"))


def generation_mix(dispatch: DataFrame) -> DataFrame:
    """Each fuel category's percentage of its region's dispatch; negative dispatch counts,
    and a zero or null total gives null."""
    return _category_sums(dispatch).select(
        "region_id", "fuel_type_category",
        share_pct("_total", "_region_total").alias("percentage_of_total_regional_dispatch"))


def unit_sums(enriched: DataFrame, *by: str) -> DataFrame:
    """Exact dispatch sum and number of readings per generator group, and per ``by`` as well.

    Sums per dispatch date add up to the sums over all dates.
    """
    return enriched.groupBy(*by, *UNIT_GROUP).agg(
        exact_sum("dispatch_mw").alias("_mw"),
        F.count("interval_datetime").alias("interval_count"))


def unit_measures(sums: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Energy, possible energy and capacity factor from the sums of each generator group."""
    return sums.select(
        *UNIT_GROUP, F.col("_mw").cast("double").alias("total_dispatch_mw"), "interval_count",
        energy_mwh("_mw", minutes).alias("total_dispatch_mwh"),
        max_possible_mwh("registered_capacity_mw", "interval_count", minutes).alias("max_possible_mwh"),
        capacity_factor_pct(energy_mwh("_mw", minutes), "registered_capacity_mw", "interval_count", minutes)
        .alias("capacity_factor_pct"))


def unit_dispatch_totals(enriched: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Energy, observed intervals, possible energy and capacity factor per generator group
    (unit plus its attributes, so a unit whose attributes changed gives several groups).

    The capacity factor divides the already rounded energy, and the interval
    count includes readings without a value.
    """
    return unit_measures(unit_sums(enriched), minutes)


def leading_generators(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` generator groups with the most energy, ties by unit then attributes."""
    return top_k(totals, "total_dispatch_mwh", k, UNIT_GROUP).select(
        F.col("station_name").alias("station"), "owner", "fuel_type",
        F.col("region_id").alias("region"), "total_dispatch_mwh", "capacity_factor_pct")


def top_generators(enriched: DataFrame, k: int = 10, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Gold report C over enriched readings; see ``leading_generators`` for the order."""
    return leading_generators(unit_dispatch_totals(enriched, minutes), k)


def report_pack(demand: DataFrame, dispatch: DataFrame, enriched: DataFrame) -> DataFrame:
    """The three gold reports as one, each line numbered in its report's order.

    A is sorted by region; B by region, then share descending, then category; C by energy
    descending with the ties of `top_generators`. Columns that a report lacks are null.
    """
    def numbered(report: str, rows: DataFrame, *order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("report").orderBy(*order))
        return rows.withColumn("report", F.lit(report)).withColumn("position", place)

    region = F.col("region_id").asc_nulls_first()
    share = F.col("percentage_of_total_regional_dispatch").desc_nulls_last()
    prices = numbered("A", region_price_summary(demand), region)
    mix = numbered("B", generation_mix(dispatch), region, share, F.col("fuel_type_category").asc_nulls_first())
    leaders = numbered("C", top_k(unit_dispatch_totals(enriched), "total_dispatch_mwh", 10, UNIT_GROUP),
                       F.col("total_dispatch_mwh").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in UNIT_GROUP))
    pack = prices.unionByName(mix, True).unionByName(leaders.withColumnRenamed("station_name", "station"), True)
    return pack.select("report", "position", *schemas.REGION_PRICE_SUMMARY.fieldNames(), *schemas.GENERATION_MIX.fieldNames()[1:],
                       "station", "owner", "fuel_type", "total_dispatch_mwh", "capacity_factor_pct")


def top_generators_per_unit(enriched: DataFrame, k: int = 10, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """The ``k`` units with the most energy, one row per unit whatever its history.

    Attributes come from the unit's latest reading; the capacity factor is
    100 * MW / capacity summed over readings with a known capacity, rounded once.
    """
    known = F.col("registered_capacity_mw").isNotNull()
    attributes = ("station_name", "owner", "fuel_type", "region_id")
    per_version = enriched.groupBy("duid", *attributes).agg(  # a few rows a unit, so only those are sorted
        exact_sum("dispatch_mw").alias("_mw"), F.max("interval_datetime").alias("_at"),
        exact_sum(F.when(known, F.col("dispatch_mw"))).alias("_mw_known"),
        exact_sum(F.when(known, F.col("registered_capacity_mw"))).alias("_cap_known"))
    per_unit = per_version.groupBy("duid").agg(
        F.max_by(F.struct(*attributes), "_at").alias("_last"), *(F.sum(c).alias(c) for c in ("_mw", "_mw_known", "_cap_known")))
    scored = per_unit.select(
        "duid", F.col("_last.station_name").alias("station"), F.col("_last.owner").alias("owner"),
        F.col("_last.fuel_type").alias("fuel_type"), F.col("_last.region_id").alias("region"),
        energy_mwh("_mw", minutes).alias("total_dispatch_mwh"),
        F.when(F.col("_cap_known") > 0, percent(F.col("_mw_known"), F.col("_cap_known")))
        .alias("capacity_factor_pct"))
    return top_k(scored, "total_dispatch_mwh", k, ["duid"])


def daily_unit_energy(dispatch: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Energy per (dispatch_date, unit) with the number of readings and of readings without a value."""
    return dispatch.groupBy("dispatch_date", "duid").agg(
        energy_mwh(exact_sum("dispatch_mw"), minutes).alias("energy_mwh"),
        F.count(F.lit(1)).alias("interval_count"),
        F.count_if(F.col("dispatch_mw").isNull()).alias("null_mw_count"))


def dispatch_energy(dispatch: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Each reading's MW as MWh over its interval, rounded to 2 places."""
    return dispatch.select("interval_datetime", "duid", "dispatch_mw",
                           energy_mwh("dispatch_mw", minutes).alias("energy_mwh"))


def region_demand_profile(demand: DataFrame) -> DataFrame:
    """Per (dispatch_date, region): mean (2 places) and peak demand, mean scheduled generation
    (2 places) and the number of intervals; NaN and null measures are ignored."""
    demand_mw = nan_to_null("total_demand_mw")
    scheduled = nan_to_null("scheduled_generation_mw")
    return demand.groupBy("dispatch_date", "region_id").agg(
        round_half_up(exact_avg(demand_mw)).alias("avg_demand_mw"),
        F.max(demand_mw).alias("peak_demand_mw"),
        round_half_up(exact_avg(scheduled)).alias("avg_scheduled_generation_mw"),
        F.count(F.lit(1)).alias("interval_count"))


def region_supply_shortfall(demand: DataFrame) -> DataFrame:
    """Per (dispatch_date, region): intervals whose scheduled generation fell short of demand,
    with the largest and total gap in MW (exact, 2 places); regions never short are absent."""
    gap = exact(nan_to_null("total_demand_mw")) - exact(nan_to_null("scheduled_generation_mw"))
    short = demand.withColumn("_gap", gap).where(F.col("_gap") > 0)
    return short.groupBy("dispatch_date", "region_id").agg(
        F.count(F.lit(1)).alias("short_intervals"),
        round_half_up(F.max("_gap")).alias("max_shortfall_mw"),
        round_half_up(F.sum("_gap")).alias("total_shortfall_mw"))


def availability_shortfall(dispatch: DataFrame) -> DataFrame:
    """Per (dispatch_date, unit): readings dispatched above their availability, and the
    largest and total excess in MW (exact, 3 places). Units that never exceed are absent."""
    excess = exact(F.col("dispatch_mw")) - exact(F.col("availability_mw"))  # null for NaN
    over = dispatch.withColumn("_excess", excess).where(F.col("_excess") > 0)
    return over.groupBy("dispatch_date", "duid").agg(
        F.count(F.lit(1)).alias("readings_over"),
        F.round(F.max("_excess"), 3).cast("double").alias("max_excess_mw"),
        F.round(F.sum("_excess"), 3).cast("double").alias("total_excess_mw"))


def price_spike_dispatch(demand: DataFrame, dispatch: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Units dispatching in a region during its intervals priced at or above the cap.

    The spike side is a filter of the price fact, typically a sliver of it; it
    is joined on (interval, region) so the hub region's volume spreads over its
    intervals, and adaptive execution broadcasts it when it turns out small.
    """
    spikes = demand.where(nan_to_null("rrp") >= F.lit(cap)).select("interval_datetime", "region_id", "rrp")
    return spikes.join(dispatch.select("interval_datetime", "region_id", "duid", "dispatch_mw"),
                       ["interval_datetime", "region_id"]).select(
        "interval_datetime", "region_id", "rrp", "duid", "dispatch_mw")


def unit_ramp_rates(dispatch: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Per (dispatch_date, unit): the largest rise and fall in MW between back-to-back readings
    (``minutes`` apart) and how many such pairs there were; readings without a value break pairs.

    The window runs per unit and dispatch date, at most one day of readings and the
    last one of the day before, so that the step over midnight counts for the new day.
    """
    w = Window.partitionBy("duid", "_day").orderBy("interval_datetime")
    follows = F.to_date(F.col("interval_datetime") + F.expr(f"INTERVAL {minutes} MINUTES"))
    days = F.explode(F.array_distinct(F.array("dispatch_date", follows)))
    paired = dispatch.select("dispatch_date", "duid", "interval_datetime", "dispatch_mw", days.alias("_day")).select(
        "dispatch_date", "_day", "duid", "interval_datetime", "dispatch_mw",
        F.lag("interval_datetime").over(w).alias("_prev_t"), F.lag("dispatch_mw").over(w).alias("_prev_mw"))
    steps = paired.where(
        (F.col("_day") == F.col("dispatch_date")) & (F.col("interval_datetime") == F.col("_prev_t") + F.expr(f"INTERVAL {minutes} MINUTES"))
        & F.col("dispatch_mw").isNotNull() & F.col("_prev_mw").isNotNull()
    ).withColumn("_step", exact(F.col("dispatch_mw")) - exact(F.col("_prev_mw")))
    return steps.groupBy("dispatch_date", "duid").agg(
        F.count(F.lit(1)).alias("step_count"),
        F.round(F.greatest(F.max("_step"), F.lit(0)), 3).cast("double").alias("max_ramp_up_mw"),
        F.round(F.greatest(-F.min("_step"), F.lit(0)), 3).cast("double").alias("max_ramp_down_mw"))


def date_window(df: DataFrame, start: str, end: str, date_col: str = "dispatch_date") -> DataFrame:
    """Rows whose date lies in [start, end]; on a table partitioned by the date this prunes
    the partitions outside the window at planning time."""
    return df.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
