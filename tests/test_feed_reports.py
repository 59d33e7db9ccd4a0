"""Reports that follow the feeds up, on readings, prices and a register made up for the tests."""

from __future__ import annotations

from gridledger.plans import feed_reports
from pyspark.sql import functions as F

NAN = float("nan")


def rows_of(spark, schema, rows, *times):
    """A table whose named columns are given as text and become timestamps."""
    return spark.createDataFrame(rows, schema).withColumns({name: F.to_timestamp(name) for name in times})


def test_gaps_lie_between_two_readings_and_cross_midnight(spark):
    times = [("A", "2024-01-01 23:45:00"), ("A", "2024-01-01 23:50:00"), ("A", "2024-01-02 00:10:00"), ("A", "2024-01-02 00:17:00"), ("B", "2024-01-01 00:00:00")]
    readings = rows_of(spark, "duid string, interval_datetime string", times, "interval_datetime")
    found = sorted((r.series_id, str(r.gap_start), str(r.gap_end), r.missing_count) for r in feed_reports.reading_gaps(readings, "duid").collect())
    assert found == [("A", "2024-01-01 23:55:00", "2024-01-02 00:05:00", 3), ("A", "2024-01-02 00:15:00", "2024-01-02 00:15:00", 1)]


def test_conflicts_compare_with_the_version_valid_then(spark):
    readings = rows_of(spark, "duid string, interval_datetime string, fuel_type string, region_id string",
                       [("A", "2024-01-01 00:05:00", "Wind", "R1"), ("A", "2024-01-01 00:10:00", "Wind", "R1"), ("A", "2024-01-03 00:05:00", "Wind", "R1"),
                        ("B", "2024-01-01 00:05:00", None, None), ("C", "2024-01-01 00:05:00", "GAS", "R1")], "interval_datetime")
    history = rows_of(spark, "duid string, fuel_type string, region_id string, effective_from string, effective_to string",
                      [("A", "WIND", "R1", "2024-01-01 00:00:00", "2024-01-02 00:00:00"), ("A", "Wind", "R1", "2024-01-02 00:00:00", "9999-12-31 00:00:00"),
                       ("B", None, None, "2024-01-01 00:00:00", "9999-12-31 00:00:00")], "effective_from", "effective_to")
    found = feed_reports.register_conflicts(readings, history).collect()
    assert [(r.duid, r.feed_fuel_type, r.register_fuel_type, r.feed_region_id, r.register_region_id, r.reading_count) for r in found] == [("A", "Wind", "WIND", "R1", "R1", 2)]


def test_revenue_counts_readings_with_a_value_and_a_price(spark):
    enriched = spark.createDataFrame([("t1", "R1", 12.0), ("t2", "R1", -6.0), ("t3", "R1", 5.0), ("t1", None, 5.0), ("t1", "R1", NAN)],
                                     "interval_datetime string, region_id string, dispatch_mw double").withColumns({"owner": F.lit("X"), "fuel_type": F.lit("GAS")})
    demand = spark.createDataFrame([("t1", "R1", 100.0), ("t2", "R1", -20.0), ("t3", "R1", NAN)], "interval_datetime string, region_id string, rrp double")
    found = {r.region_id: r for r in feed_reports.spot_revenue(enriched, demand).collect()}
    assert (found["R1"].energy_mwh, found["R1"].revenue, found["R1"].average_price) == (0.5, 110.0, 220.0)
    assert (found["R1"].priced_count, found["R1"].unpriced_count) == (2, 2)
    assert (found[None].energy_mwh, found[None].average_price, found[None].unpriced_count) == (None, None, 1)


def test_prices_are_sent_to_the_readings(spark):
    enriched = spark.createDataFrame([("t1", "R1", 12.0, "X", "GAS")], "interval_datetime string, region_id string, dispatch_mw double, owner string, fuel_type string")
    demand = spark.createDataFrame([("t1", "R1", 100.0)], "interval_datetime string, region_id string, rrp double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the prices were too many for Spark's own estimate
    try:
        plan = feed_reports.spot_revenue(enriched, demand)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_restatements_show_the_mean_before_and_after_each_load(spark):
    given = [(1, "00:05", 10.0), (1, "00:10", None), (2, "00:05", 10.0), (3, "00:05", 20.0), (3, "00:15", 40.0), (4, "00:10", NAN), (5, "00:05", None), (5, "bad", 1.0)]
    raw = spark.createDataFrame([(f"2024-01-01 {at}:00", "R1", price, load) for load, at, price in given], "interval_datetime string, region_id string, rrp double, load int")
    raw = raw.select("interval_datetime", "region_id", "rrp", F.lit(1.0).alias("total_demand_mw"), F.lit(1.0).alias("scheduled_generation_mw"),
                     F.date_add(F.lit("2024-01-01").cast("date"), "load").alias("ingestion_date"), F.lit("f").alias("source_file_name"), F.lit(None).cast("timestamp").alias("ingested_at"))
    found = sorted((r.ingestion_date.day - 1, r.added_count, r.revised_count, r.interval_count, r.previous_avg_rrp, r.avg_rrp) for r in feed_reports.price_restatements(raw).collect())
    assert found == [(1, 2, 0, 2, None, 10.0), (3, 1, 1, 3, 10.0, 30.0), (5, 0, 1, 3, 30.0, 40.0)]
