"""The gold reports as one numbered pack. Units, owners and regions are made up for the test."""

from __future__ import annotations

import datetime as dt

from gridledger import schemas
from gridledger.plans import reports

NOON = dt.datetime(2024, 1, 1, 12)


def test_every_report_line_is_numbered_in_its_order(spark):
    demand = spark.createDataFrame([("R2", 10.0), (None, 5.0), ("R1", -1.0)], "region_id string, rrp double")
    dispatch = spark.createDataFrame([("R1", "COAL", 30.0), ("R1", "GAS", 70.0), ("R1", None, None)],
                                     "region_id string, fuel_type string, dispatch_mw double")
    enriched = spark.createDataFrame(
        [(NOON, NOON.date(), "R1", duid, mw, 100.0, f"Station {duid}", "GAS", "Owner", 100.0) for duid, mw in (("B", 12.0), ("A", 12.0), ("C", 24.0), ("D", None))],
        schemas.ENRICHED_DISPATCH)
    rows = sorted(reports.report_pack(demand, dispatch, enriched).collect(), key=lambda r: (r["report"], r["position"]))
    assert [(r["position"], r["region_id"], r["avg_rrp"]) for r in rows if r["report"] == "A"] == [(1, None, 5.0), (2, "R1", -1.0), (3, "R2", 10.0)]
    shares = [(r["position"], r["percentage_of_total_regional_dispatch"]) for r in rows if r["report"] == "B"]
    assert shares == [(1, 70.0), (2, 30.0), (3, None)]
    assert [(r["position"], r["station"], r["total_dispatch_mwh"]) for r in rows if r["report"] == "C"] == [
        (1, "Station C", 2.0), (2, "Station A", 1.0), (3, "Station B", 1.0), (4, "Station D", None)]
