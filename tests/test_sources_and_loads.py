"""Landing files, header checks, mailbox extraction, incremental loads and streams.

Every file, message, unit and reading below is made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.functions.time import parse_interval_time
from gridledger.operators.dedupe import DISPATCH_SURVIVOR_ORDER, dedupe_on_grain
from gridledger.plans import loads
from gridledger.sources.csv import read_csv_declared, relative_path, scan_csv_checked, stamp_from_manifest
from gridledger.sources.landing import OPEN_FILES, scan_dated_landing, write_csv_files, write_dated_landing
from gridledger.sources.tables import write_bronze

HEADER = "interval_datetime,duid,region_id,dispatch_mw,availability_mw,fuel_type\n"


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


@pytest.mark.parametrize("text,valid", [
    ("2024-01-02 00:00:00", True), ("2024-02-29 23:59:59", True), ("2024-02-30 10:00:00", False),
    ("2024/01/02 00:00:00", False), ("2024-1-02 00:00:00", False), ("", False), (None, False),
    ("2024-01-02 24:00:00", False), ("2024-01-02 23:59:60", False), ("2024-01-02 00:00:00 ", False),
    ("2024-01-02T00:00:00", False), ("+2024-01-02 00:00:00", False), ("2024-01-02 00:00:00\n", False),
])
def test_interval_text_must_be_exact(spark, text, valid):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_interval_time("s").alias("t")).first()["t"]
    assert (got is not None) == valid


def test_survivor_prefers_newest_load_then_nan_then_numbers(spark):
    base = ("2024-01-01 00:05:00", "U1", "R", None, None, None)
    rows = [("2024-01-01 00:05:00", "U1", "R", 5.0, 1.0, "GAS", dt.date(2024, 1, 2), "f1", dt.datetime(2024, 1, 2)),
            ("2024-01-01 00:05:00", "U1", "R", float("nan"), 1.0, "GAS", dt.date(2024, 1, 4), "f3",
             dt.datetime(2024, 1, 4)),
            ("2024-01-01 00:05:00", "U1", "R", 9.0, 1.0, "GAS", dt.date(2024, 1, 4), "f3", dt.datetime(2024, 1, 4)),
            ("2024-01-01 00:05:00", "U1", "R", None, 1.0, "GAS", dt.date(2024, 1, 4), "f3", dt.datetime(2024, 1, 4))]
    assert base
    df = spark.createDataFrame(rows, schemas.UNIT_DISPATCH_BRONZE)
    kept = dedupe_on_grain(df, ["interval_datetime", "duid"], DISPATCH_SURVIVOR_ORDER).collect()
    assert len(kept) == 1 and str(kept[0]["dispatch_mw"]) == "nan"


def test_declared_scan_rejects_swapped_header(spark, workdir):
    good = _write(workdir, "a/2024/01/01/f.csv", HEADER + "2024-01-01 00:05:00,U1,R1,1.5,2.0,wind \n")
    bad = _write(workdir, "a/bad/f.csv", HEADER.replace("duid,region_id", "region_id,duid") + "x,R1,U1,1,2,GAS\n")
    with pytest.raises(Exception):
        read_csv_declared(spark, [good, bad], schemas.UNIT_DISPATCH_CSV).collect()
    rows, rejected = scan_csv_checked(spark, workdir, schemas.UNIT_DISPATCH_CSV)
    assert [tuple(r)[:6] for r in rows.collect()] == [("2024-01-01 00:05:00", "U1", "R1", 1.5, 2.0, "wind ")]
    assert [r["source_file_name"] for r in rejected.collect()] == ["a/bad/f.csv"]


def test_dated_landing_round_trip_and_range(spark, workdir):
    rows = [(f"2024-01-0{d} 00:05:00", "U1", "R1", float(d), 1.0, "Wind", dt.date(2024, 1, d)) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, "interval_datetime string, duid string, region_id string, dispatch_mw double,"
                                     " availability_mw double, fuel_type string, day date")
    written = write_dated_landing(df, workdir, "unit_dispatch", "raw_unit_dispatch.csv", "day",
                                  schemas.UNIT_DISPATCH_CSV.fieldNames())
    assert sorted(r["relative_path"] for r in written.collect()) == [
        f"unit_dispatch/2024/01/0{d}/raw_unit_dispatch.csv" for d in (1, 2, 3)]
    back = scan_dated_landing(spark, workdir, "unit_dispatch", schemas.UNIT_DISPATCH_CSV, "2024-01-02", "2024-01-05")
    assert sorted((r["dispatch_mw"], r["trading_day"]) for r in back.collect()) == [
        (2.0, dt.date(2024, 1, 2)), (3.0, dt.date(2024, 1, 3))]


def _msg(mid, sender, received, name, text):
    content = base64.b64encode(text.encode("utf-8")).decode("ascii")
    return (mid, sender, received, "subject", [(name, "text/csv", len(text), content)])


def _bronze_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.UNIT_DISPATCH_BRONZE)


@pytest.mark.parametrize(("loads_of_a_task", "files"), [(1, 4), (8, 8)])
def test_backfill_stores_rows_where_they_are_unless_scattered(spark, workdir, loads_of_a_task, files):
    load = F.col("id") % 8 if loads_of_a_task == 8 else F.floor(F.col("id") / 16)
    rows = spark.range(0, 64 if loads_of_a_task == 8 else 32, 1, 4).select(
        F.lit("2024-01-01 00:05:00").alias("interval_datetime"), F.col("id").cast("string").alias("duid"),
        F.date_add(F.lit("2024-01-01").cast("date"), load.cast("int")).alias("ingestion_date"), F.lit("f.csv").alias("source_file_name"))
    write_bronze(rows, f"{workdir}/bronze", many_days=True)
    stored = spark.read.parquet(f"{workdir}/bronze")
    assert sorted(map(tuple, stored.select("duid", "ingestion_date").collect())) == sorted(map(tuple, rows.select("duid", "ingestion_date").collect()))
    assert len(stored.inputFiles()) == files


def test_incremental_load_applies_late_correction(spark, workdir):
    def row(t, unit, mw, day):
        return (t, unit, "R1", mw, 1.0, "GAS", day, f"raw/{day}/f.csv", dt.datetime.combine(day, dt.time(6)))
    jan2, jan4 = dt.date(2024, 1, 2), dt.date(2024, 1, 4)
    first = [row("2024-01-01 00:05:00", "U1", 10.0, jan2), row("2024-01-01 00:10:00", "U1", 11.0, jan2)]
    later = [row("2024-01-01 00:05:00", "U1", 99.0, jan4), row("2024-01-03 00:05:00", "U1", 5.0, jan4)]
    bronze, silver, index = f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/index"
    write_bronze(_bronze_rows(spark, first), bronze)
    loads.incremental_silver_load(spark, bronze, silver, index, jan2, loads.DISPATCH)
    write_bronze(_bronze_rows(spark, later), bronze)
    touched = loads.incremental_silver_load(spark, bronze, silver, index, jan4, loads.DISPATCH)
    assert touched == [dt.date(2024, 1, 1), dt.date(2024, 1, 3)]
    got = sorted((str(r["interval_datetime"]), r["dispatch_mw"])
                 for r in loads.read_silver(spark, silver, loads.DISPATCH).collect())
    assert got == [("2024-01-01 00:05:00", 99.0), ("2024-01-01 00:10:00", 11.0), ("2024-01-03 00:05:00", 5.0)]
    loads.incremental_silver_load(spark, bronze, silver, index, jan2, loads.DISPATCH)
    again = sorted((str(r["interval_datetime"]), r["dispatch_mw"])
                   for r in loads.read_silver(spark, silver, loads.DISPATCH).collect())
    assert again == got


def test_layer_tables_are_created_once(spark, workdir):
    from gridledger.sources.tables import create_layer_tables

    made = create_layer_tables(spark, workdir)
    assert create_layer_tables(spark, workdir) == made
    assert set(spark.table("silver.unit_dispatch_interval").columns) == set(schemas.UNIT_DISPATCH_SILVER.fieldNames())
    assert "ingestion_date" in spark.table("bronze.unit_dispatch_raw").columns


def test_stamp_ingestion_date_replays_a_day(spark):
    from gridledger.sources.csv import stamp_ingestion_date

    df = stamp_ingestion_date(spark.createDataFrame([(1,)], "x int"), "2024-01-05")
    assert df.first()["ingestion_date"] == dt.date(2024, 1, 5)


def test_recorded_load_clocks_move_no_rows_between_tasks(spark, workdir):
    path = _write(workdir, "raw/f.csv", HEADER + "2024-01-01 00:05:00,U1,R1,1.5,2.0,GAS\n")
    clock = (dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3))
    manifest = spark.createDataFrame([("raw/f.csv", *clock)], "source_file_name string, ingestion_date date, ingested_at timestamp")
    stamped = stamp_from_manifest(read_csv_declared(spark, path, schemas.UNIT_DISPATCH_CSV), workdir, manifest)
    assert "hashpartitioning" not in stamped._jdf.queryExecution().executedPlan().toString()
    assert [(r["ingestion_date"], r["ingested_at"]) for r in stamped.collect()] == [clock]


def test_landing_files_are_written_unsorted_and_whole(spark, workdir):
    def written(files: int) -> str:
        rows = spark.range(files * 5).selectExpr("id", f"concat('f{files}/', id % {files}, '.csv') AS path")
        counts = write_csv_files(rows.coalesce(1), workdir, "path", ["id"]).collect()
        assert [r["row_count"] for r in counts] == [5] * files
        assert spark.read.option("header", "true").csv(f"{workdir}/f{files}").distinct().count() == files * 5
        plans = spark._jsparkSession.sharedState().statusStore().executionsList()
        return next(p for p in (plans.apply(i).physicalPlanDescription() for i in reversed(range(plans.size()))) if "WriteFiles" in p)

    assert "Sort" not in written(3)
    written(OPEN_FILES * 10)  # more than a task keeps open
