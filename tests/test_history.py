"""Type-2 history: seeding, merging, rejection, and agreement of the one-pass build with
merging copy by copy. Units and owners in the hand-made copies are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalise
from gridledger import schemas
from gridledger.operators import history as hist

OPEN = dt.datetime(9999, 12, 31)


def _copy(spark, pairs):
    rows = [(d, f"Station {d}", "REG0", "WIND", o, 10.0) for d, o in pairs]
    return spark.createDataFrame(rows, "duid string, station_name string, region_id string, fuel_type string, "
                                       "owner string, registered_capacity_mw double")


def _rows(df):
    return sorted((r["duid"], r["owner"], r["effective_from"], r["effective_to"]) for r in df.collect())


def test_merge_by_hand(spark):
    seed = hist.seed_history(_copy(spark, [("A", "X"), ("B", "X"), ("C", "X"), ("D", None)]))
    feb = _copy(spark, [("A", "X"), ("B", "Y"), ("D", None), ("E", "X")])
    h1 = hist.merge_snapshot(seed, feb, "2024-02-01 00:00:00")
    start, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    assert _rows(h1) == sorted([("A", "X", start, OPEN), ("B", "X", start, t1), ("B", "Y", t1, OPEN),
                                ("C", "X", start, t1), ("D", None, start, OPEN), ("E", "X", t1, OPEN)])
    assert _rows(hist.merge_snapshot(h1, feb, "2024-02-01 00:00:00")) == _rows(h1)
    mar = _copy(spark, [("A", "X"), ("B", "Y"), ("D", None), ("E", "X"), ("C", "X")])
    h2 = hist.merge_snapshot(h1, mar, "2024-03-01 00:00:00")
    assert len(_rows(h2)) == 7
    assert ("C", "X", dt.datetime(2024, 3, 1), OPEN) in _rows(h2)


@pytest.mark.parametrize("pairs", [[("A", "X"), ("A", "Y")], [(None, "X")], []])
def test_bad_copies_are_rejected(spark, pairs):
    seed = hist.seed_history(_copy(spark, [("A", "X")]))
    with pytest.raises(hist.SnapshotRejected):
        hist.merge_snapshot(seed, _copy(spark, pairs), "2024-02-01 00:00:00")


def test_change_not_after_latest_is_rejected(spark):
    seed = hist.seed_history(_copy(spark, [("A", "X")]))
    h1 = hist.merge_snapshot(seed, _copy(spark, [("A", "Y")]), "2024-02-01 00:00:00")
    with pytest.raises(hist.SnapshotRejected):
        hist.merge_snapshot(h1, _copy(spark, [("A", "Z")]), "2024-01-15 00:00:00")


def test_case_change_of_owner_is_a_change(spark):
    seed = hist.seed_history(_copy(spark, [("A", "Acme Pty Ltd")]))
    h1 = hist.merge_snapshot(seed, _copy(spark, [("A", "ACME PTY LTD")]), "2024-02-01 00:00:00")
    log = hist.owner_changes(h1).collect()
    assert [(r["old_owner"], r["new_owner"]) for r in log] == [("Acme Pty Ltd", "ACME PTY LTD")]


def test_one_pass_build_equals_merging_copy_by_copy(spark, data_dir):
    snaps = spark.read.parquet(f"{data_dir}/sf0.01/generator_snapshots.parquet")
    accepted = [r[0] for r in hist.validate_snapshots(snaps).where("accepted").orderBy("snapshot_date").collect()]
    copies = {d: snaps.where(F.col("snapshot_date") == F.lit(d)).select("duid", *schemas.TRACKED_ATTRIBUTES)
              for d in accepted}
    merged = hist.seed_history(copies[accepted[0]])
    for d in accepted[1:]:
        merged = hist.merge_snapshot(merged, copies[d], f"{d} 00:00:00").checkpoint()
    built = hist.build_history(snaps)
    assert normalise(built.collect()) == normalise(merged.select(*schemas.HISTORY_COLUMNS).collect())
    assert hist.overlapping_versions(built).count() == 0


def test_overlap_check_against_brute_force(spark):
    d = dt.datetime
    rows = [("A", "s", "r", "f", "o", 1.0, d(2024, 1, 1), d(2024, 1, 10)),
            ("A", "s", "r", "f", "p", 1.0, d(2024, 1, 5), d(2024, 1, 7)),
            ("A", "s", "r", "f", "q", 1.0, d(2024, 1, 7), OPEN),
            ("A", "s", "r", "f", "z", 1.0, d(2024, 1, 7), OPEN),
            ("B", "s", "r", "f", "o", 1.0, d(2024, 1, 1), d(2024, 1, 2)),
            ("B", "s", "r", "f", "o", 1.0, d(2024, 1, 2), OPEN)]
    history = spark.createDataFrame(rows, schemas.GENERATOR_HISTORY)
    got = {tuple(r) for r in hist.overlapping_versions(history).collect()}
    want = set()
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and a[0] == b[0] and a[6] < b[7] and b[6] < a[7] and (a[6], i) < (b[6], j):
                want.add((a[0], a[6], b[6]))
    assert got == want


def test_versions_at_instant(spark):
    seed = hist.seed_history(_copy(spark, [("A", "X"), ("B", "X")]))
    h1 = hist.merge_snapshot(seed, _copy(spark, [("A", "Y")]), "2024-02-01 00:00:00")
    at = {r["duid"]: r["owner"] for r in hist.versions_at(h1, "2024-02-01 00:00:00").collect()}
    assert at == {"A": "Y"}
