"""Publishing, partial refreshes and withdrawn loads against reference SQL."""

from __future__ import annotations

import pytest
from gridledger.plans import feed_reports, loads, queries, warehouse
from gridledger.plans.reference_sql import reference_sql

JOBS = [warehouse.enriched_partition_refresh, warehouse.load_withdrawal, feed_reports.renewable_curtailment]


def test_stored_readings_are_not_gathered_by_date_again(spark, small_dir, monkeypatch):
    written = []
    prepare = loads._enriched_for_write
    monkeypatch.setattr(loads, "_enriched_for_write", lambda *given, **named: written.append(prepare(*given, **named)) or written[-1])
    queries.gold_views_publish(spark, small_dir)
    assert len(written) == 1
    assert "RebalancePartitions" not in written[0]._jdf.queryExecution().optimizedPlan().toString()
