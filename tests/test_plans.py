"""Physical plans: pruning, join strategy, top-k, and no Python evaluation anywhere."""

from __future__ import annotations

import pytest

from gridledger.plans import loads, queries, reports
from gridledger.sources.tables import write_silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_window_prunes_silver_partitions(spark, small_dir, workdir):
    raw = queries.dispatch_raw(spark, small_dir)
    path = f"{workdir}/silver"
    loads.load_silver(raw, path, loads.DISPATCH)
    windowed = reports.date_window(loads.read_silver(spark, path, loads.DISPATCH), "2024-01-02", "2024-01-02")
    plan = _plan(windowed)
    pruning = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "dispatch_date" in pruning and "2024-01-02" in pruning
    assert {r["dispatch_date"].isoformat() for r in windowed.collect()} == {"2024-01-02"}


def test_point_in_time_join_broadcasts_the_small_history(spark, small_dir):
    plan = _plan(queries.unit_dispatch_totals(spark, small_dir))
    joins = [line for line in plan.splitlines() if "Join" in line and "LeftOuter" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_point_in_time_join_shuffles_a_history_above_the_size_limit(spark, small_dir):
    facts = queries._silver_dispatch(spark, small_dir)
    history = queries._history(spark, small_dir)
    from gridledger.operators.joins import point_in_time_join

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = point_in_time_join(facts, history, ["owner"])
        plan = _plan(joined)
        joins = [line for line in plan.splitlines() if "Join" in line and "LeftOuter" in line]
        assert joins and all("SortMergeJoin" in line for line in joins)
        assert joined.count() == facts.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_generators_is_a_top_k(spark, small_dir):
    plan = _plan(queries.top_generators_by_volume(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(queries.landed_region_price_report(spark, small_dir))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<interval_datetime:string,region_id:string,rrp:double>"


@pytest.mark.parametrize("name", ["region_price_summary", "generation_mix_by_fuel", "top_generators_by_volume",
                                  "correction_audit", "generator_history_build"])
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_enriched_refresh_with_a_shuffled_history_keeps_rows_and_gathers_dates(spark, small_dir, workdir):
    facts = queries._silver_dispatch(spark, small_dir)
    history = queries._history(spark, small_dir)
    direct = loads.enrich(facts, history)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = loads.refresh_enriched(facts, history, f"{workdir}/enriched", "v1")
        plan = _plan(loads._enriched_for_write(facts, history))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = spark.read.parquet(folder).select(*loads.schemas.ENRICHED_COLUMNS)
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
    assert "hashpartitioning(dispatch_date" in plan and "REBALANCE_PARTITIONS_BY_COL" in plan


def test_audits_compare_only_the_rows_of_repeated_keys(spark, small_dir):
    plan = _plan(queries.dispatch_grain_check(spark, small_dir))
    assert "Expand" in plan and "LeftSemi" in plan.split("Expand")[1]


def test_enriched_refresh_shuffles_no_attributes_and_no_stored_readings(spark, small_dir, workdir, monkeypatch):
    write_silver(queries._silver_dispatch(spark, small_dir), f"{workdir}/silver")
    facts = loads.read_silver(spark, f"{workdir}/silver", loads.DISPATCH)
    history = queries._history(spark, small_dir).localCheckpoint()
    joined_first = "REBALANCE_PARTITIONS_BY_COL"
    assert joined_first not in _plan(loads._enriched_for_write(facts, history, stored=True))
    above_join = _plan(loads._enriched_for_write(facts, history)).split("BroadcastHashJoin")[0]
    assert joined_first not in above_join
    monkeypatch.setattr(loads, "VERSIONS_SENT", 0)
    assert joined_first in _plan(loads._enriched_for_write(facts, history, stored=True))
