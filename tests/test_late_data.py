"""Data that comes late or is replaced reaches every table; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from gridledger.functions.measures import capacity_factor_pct, share_pct
from gridledger.plans import loads, reports
from gridledger.sources.landing import write_csv_files
from gridledger.sources.tables import read_table, write_bronze
from pyspark.sql import functions as F


def test_percentages_are_rounded_once(spark):
    rows = spark.createDataFrame([(12344999.97, 1e8, 12.34), (1.005, 100.0, 1.01), (-1.005, 100.0, -1.01), (1.0, 0.0, None)], "a double, b double, pct double")
    for r in rows.select("pct", share_pct("a", "b").alias("share"), capacity_factor_pct("a", "b", F.lit(12)).alias("factor")).collect():
        assert r.share == r.factor == r.pct


def test_a_record_limit_does_not_split_a_file(spark, workdir):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        rows = spark.range(5).withColumn("path", F.lit("a/b.csv"))
        assert write_csv_files(rows, workdir, "path", ["id"]).first().row_count == 5
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    with open(f"{workdir}/a/b.csv") as file:
        assert file.read().split() == ["id", "0", "1", "2", "3", "4"]


def test_ramps_count_over_midnight_and_nan_is_no_excess(spark):
    times = [("2024-01-01 23:50:00", 5.0), ("2024-01-01 23:55:00", 10.0), ("2024-01-02 00:00:00", 499.0), ("2024-01-02 00:10:00", float("nan"))]
    rows = spark.createDataFrame([(t, "A", mw, 400.0) for t, mw in times], "t string, duid string, dispatch_mw double, availability_mw double")
    rows = rows.select(F.to_timestamp("t").alias("interval_datetime"), F.to_date("t").alias("dispatch_date"), "duid", "dispatch_mw", "availability_mw")
    ramps = {r.dispatch_date.day: (r.step_count, r.max_ramp_up_mw) for r in reports.unit_ramp_rates(rows).collect()}
    assert ramps == {1: (1, 5.0), 2: (1, 489.0)}
    over = reports.availability_shortfall(rows).collect()
    assert [(r.readings_over, r.total_excess_mw) for r in over] == [(1, 99.0)]


def test_a_replaced_load_date_leaves_no_stale_rows(spark, workdir):
    def bronze(times):
        given = {"interval_datetime": F.col("t"), "duid": F.lit("A"), "ingestion_date": F.lit("2024-01-05").cast("date")}
        fields = loads.DISPATCH.bronze_schema.fields
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))
        rows.write.mode("overwrite").partitionBy("ingestion_date").parquet(f"{workdir}/bronze")

    for times in (["2024-01-01 00:05:00", "2024-01-02 00:05:00", "2024-01-02 00:10:00"], ["2024-01-02 00:05:00"], []):
        if times:
            bronze(times)
        else:
            bronze(["not a time"])
        loads.incremental_silver_load(spark, f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/index", dt.date(2024, 1, 5), loads.DISPATCH)
        found = read_table(spark, f"{workdir}/silver").select(F.date_format("interval_datetime", "yyyy-MM-dd HH:mm:ss")).collect()
        assert sorted(r[0] for r in found) == times


def _readings(spark, day, readings):
    """Bronze rows of one load date; the values are made up for the test."""
    given = {"interval_datetime": F.col("t"), "duid": F.lit("A"), "dispatch_mw": F.col("mw"), "ingestion_date": F.lit(f"2024-01-{day:02d}"),
             "source_file_name": F.lit(f"{day}.csv")}
    rows = spark.createDataFrame(readings, "t string, mw double")
    return rows.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in loads.DISPATCH.bronze_schema.fields))


def test_a_large_day_leaves_the_silver_of_other_dates_in_place(spark, workdir, monkeypatch):
    def bronze(day, times):
        given = {"interval_datetime": F.col("t"), "duid": F.lit("A"), "dispatch_mw": F.lit(float(day)), "ingestion_date": F.lit(f"2024-01-0{day}").cast("date")}
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(
            *(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in loads.DISPATCH.bronze_schema.fields))
        write_bronze(rows, f"{workdir}/bronze")
        loads.incremental_silver_load(spark, f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/index", dt.date(2024, 1, day), loads.DISPATCH)

    monkeypatch.setattr(loads, "KEYS_SENT", 2)
    bronze(2, ["2024-01-01 00:05:00", "2024-01-01 00:10:00", "2024-01-01 00:15:00", "2024-01-02 00:00:00"])
    built, renew = [], loads.DISPATCH.to_silver

    def counted(rows, **options):
        built.append(rows.count())
        return renew(rows, **options)

    monkeypatch.setattr(loads, "DISPATCH", replace(loads.DISPATCH, to_silver=counted))
    bronze(3, ["2024-01-01 00:10:00", *(f"2024-01-02 00:{minute:02d}:00" for minute in range(0, 50, 5))])
    assert built == [2 + 1 + 10]  # both deliveries of the late reading, and all rows of the date that its own load brings
    found = read_table(spark, f"{workdir}/silver").groupBy(F.col("dispatch_date").cast("string"), "dispatch_mw").count().collect()
    assert sorted(map(tuple, found)) == [("2024-01-01", 2.0, 2), ("2024-01-01", 3.0, 1), ("2024-01-02", 3.0, 10)]


def test_tasks_of_a_shuffle_do_not_grow_with_its_rows(spark):
    rows = spark.createDataFrame([], loads.DISPATCH.bronze_schema).union(spark.range(20_000).select(
        F.lit("2024-01-01 00:05:00"), F.col("id").cast("string"), *(F.lit(None) for _ in loads.DISPATCH.bronze_schema.fields[2:])))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        assert loads.DISPATCH.silver(rows).select(F.spark_partition_id()).distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
