"""Reports on small hand-made rows with values worked out by hand.

All units, regions, stations, owners and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from gridledger import schemas
from gridledger.operators.cleaning import clean_region_demand
from gridledger.plans import loads, reports

T0 = dt.datetime(2024, 8, 1)


def _t(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _demand(spark, rows):
    lineage = (dt.date(2024, 8, 2), "raw/market/region_demand/2024/08/01/raw_dispatch_intervals.csv",
               dt.datetime(2024, 8, 2, 6, 0))
    return spark.createDataFrame([(*r, 1.0, 1.0, *lineage) for r in rows], schemas.REGION_DEMAND_BRONZE)


def test_price_summary_by_hand(spark):
    rows = [("2024-08-01 00:05:00", "REG0", 100.0), ("2024-08-01 00:10:00", "REG0", 17500.0),
            ("2024-08-01 00:15:00", "REG0", 15000.0), ("2024-08-01 00:20:00", "REG0", -50.0),
            ("2024-08-01 00:25:00", "REG0", 0.0), ("2024-08-01 00:30:00", "REG0", None),
            ("2024-08-01 00:05:00", "REG1", None),
            ("junk", "REG0", 999.0), ("2024-08-01 00:05:00", None, 999.0)]
    clean = clean_region_demand(_demand(spark, rows))
    got = {r["region_id"]: tuple(r)[1:] for r in reports.region_price_summary(clean).collect()}
    assert got == {"REG0": (6510.0, -50.0, 17500.0, 1, 1), "REG1": (None, None, None, 0, 0)}
    lower_cap = {r["region_id"]: r["count_intervals_at_price_cap"]
                 for r in reports.region_price_summary(clean, cap=15000.0).collect()}
    assert lower_cap == {"REG0": 2, "REG1": 0}


def test_nan_price_counts_as_missing(spark):
    rows = [("2024-08-01 00:05:00", "REG0", float("nan")), ("2024-08-01 00:10:00", "REG0", 10.0)]
    got = reports.region_price_summary(clean_region_demand(_demand(spark, rows))).collect()[0]
    assert tuple(got)[1:] == (10.0, 10.0, 10.0, 0, 0)


def _dispatch(spark, rows):
    return spark.createDataFrame(
        [(_t(5), dt.date(2024, 8, 1), region, f"U{i}", mw, None, fuel) for i, (region, fuel, mw) in enumerate(rows)],
        schemas.UNIT_DISPATCH_SILVER)


def test_generation_mix_by_hand(spark):
    rows = [("REG0", "WIND", 10.0), ("REG0", "SOLAR_UTILITY", 20.0), ("REG0", "HYDRO", 30.0),
            ("REG0", "COAL", 120.0), ("REG0", None, 20.0),
            ("REG1", "GAS", 50.0), ("REG1", "BATTERY", -50.0),
            ("REG2", "GAS", 150.0), ("REG2", "BATTERY", -50.0),
            ("REG3", "Wind", 1.0), ("REG3", "wind ", 3.0)]
    got = {(r[0], r[1]): r[2] for r in reports.generation_mix(_dispatch(spark, rows)).collect()}
    assert got == {("REG0", "COAL"): 60.0, ("REG0", "RENEWABLES"): 30.0, ("REG0", None): 10.0,
                   ("REG1", "GAS"): None, ("REG1", "BATTERY"): None,
                   ("REG2", "GAS"): 150.0, ("REG2", "BATTERY"): -50.0,
                   ("REG3", "Wind"): 25.0, ("REG3", "wind "): 75.0}


def test_share_rounds_exact_ties_half_up(spark):
    # 1/8 = 12.5% of the region exactly; 0.5 away from zero on an exact tie.
    rows = [("REG0", "GAS", 1.0), ("REG0", "COAL", 7.0), ("REG1", "GAS", 1.0), ("REG1", "COAL", 1999.0)]
    got = {(r[0], r[1]): r[2] for r in reports.generation_mix(_dispatch(spark, rows)).collect()}
    assert got[("REG0", "GAS")] == 12.5
    assert got[("REG1", "GAS")] == 0.05


def _history(spark):
    open_end = dt.datetime(9999, 12, 31)
    rows = [("A", "Station A", "REG0", "WIND", "X", 100.0, dt.datetime(2024, 1, 1), _t(10)),
            ("A", "Station A", "REG0", "WIND", "Y", 100.0, _t(10), open_end),
            ("B", "Station B", "REG0", "GAS", "X", 0.0, dt.datetime(2024, 1, 1), open_end),
            ("D", "Station D", "REG0", "COAL", "X", 1.0, dt.datetime(2024, 1, 1), open_end)]
    return spark.createDataFrame(rows, schemas.GENERATOR_HISTORY)


def _facts(spark):
    rows = [("A", _t(10), 120.0), ("A", _t(15), None), ("A", _t(5), 60.0),
            ("A", dt.datetime(2023, 12, 31, 23, 55), 36.0), ("C", _t(5), 24.0), ("B", _t(5), 12.0),
            ("D", _t(5), 1.0)]
    return spark.createDataFrame([(t, t.date(), "REG0", u, mw, None, "WIND") for u, t, mw in rows],
                                 schemas.UNIT_DISPATCH_SILVER)


def test_point_in_time_join_keeps_every_fact(spark):
    enriched = loads.enrich(_facts(spark), _history(spark))
    assert enriched.count() == 7
    owners = {(r["duid"], r["interval_datetime"]): r["owner"] for r in enriched.collect()}
    assert owners[("A", _t(10))] == "Y"
    assert owners[("A", _t(5))] == "X"
    assert owners[("A", dt.datetime(2023, 12, 31, 23, 55))] is None
    assert owners[("C", _t(5))] is None


def test_top_generators_by_hand(spark):
    enriched = loads.enrich(_facts(spark), _history(spark))
    got = sorted((r["owner"], r["total_dispatch_mwh"], r["capacity_factor_pct"])
                 for r in reports.top_generators(enriched).collect() if r["owner"] is not None)
    assert got == [("X", 0.08, 96.0), ("X", 1.0, None), ("X", 5.0, 60.0), ("Y", 10.0, 60.0)]
    unmatched = sorted(r["total_dispatch_mwh"] for r in reports.top_generators(enriched).collect()
                       if r["owner"] is None)
    assert unmatched == [2.0, 3.0]


def test_top_generators_per_unit_by_hand(spark):
    enriched = loads.enrich(_facts(spark), _history(spark))
    got = {r["duid"]: (r["total_dispatch_mwh"], r["capacity_factor_pct"])
           for r in reports.top_generators_per_unit(enriched).collect()}
    assert got == {"A": (18.0, 60.0), "C": (2.0, None), "B": (1.0, None), "D": (0.08, 100.0)}


def test_energy_rounds_exact_ties_half_up(spark):
    # -831.18 MW over five minutes is exactly -69.265 MWh; 0.06 MW is exactly 0.005 MWh.
    rows = [("REG0", "GAS", -831.18), ("REG0", "GAS", 0.06)]
    df = _dispatch(spark, rows)
    got = sorted(r["energy_mwh"] for r in reports.dispatch_energy(df).collect())
    assert got == [-69.27, 0.01]


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_breaks_ties_by_unit(spark, k):
    rows = [(_t(5), dt.date(2024, 8, 1), "REG0", u, 12.0, None, None, None, None, None) for u in "QPRS"]
    enriched = spark.createDataFrame(rows, schemas.ENRICHED_DISPATCH)
    got = [r["duid"] for r in reports.top_generators_per_unit(enriched, k=k).collect()]
    assert got == ["P", "Q", "R"][:k]
