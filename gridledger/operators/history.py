"""Type-2 history of generator attributes built from daily register copies.

A register copy (snapshot) is accepted only if no unit code is null or
repeated. Versions are half-open ``[effective_from, effective_to)``; an open
version ends at ``OPEN_END``, never at null. Versions of one unit never
overlap, so the point-in-time join keeps the fact count.

``build_history`` derives the whole history from all accepted copies in one
declarative pass (gaps and islands over each unit's copies), which equals
seeding from the first copy and merging every later copy in date order.
``merge_snapshot`` is that single merge step, for daily runs that add one copy
to a stored history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.config import HISTORY_SEED_START, OPEN_END
from gridledger.operators.joins import point_in_time_join
from gridledger.schemas import HISTORY_COLUMNS, TRACKED_ATTRIBUTES


class SnapshotRejected(ValueError):
    """A register copy that must not be merged (null or repeated units, empty, or out of order)."""


def _ts(text: str) -> Column:
    return F.to_timestamp(F.lit(text))


def _same(left: str, right: str, tracked: Sequence[str]) -> Column:
    """Null-safe, exact equality of the tracked attributes of two prefixed column sets."""
    cond: Column = F.lit(True)
    for a in tracked:
        cond = cond & F.col(f"{left}{a}").eqNullSafe(F.col(f"{right}{a}"))
    return cond


def validate_snapshots(snapshots: DataFrame, key: str = "duid",
                       date_col: str = "snapshot_date") -> DataFrame:
    """One row per copy: rows, rows with a null unit, units present more than once, accepted.

    Two small aggregations: per (copy, unit), then per copy.
    """
    per_key = snapshots.groupBy(date_col, key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy(date_col).agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_duid_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_duids"),
    ).withColumn("accepted", (F.col("null_duid_rows") == 0) & (F.col("repeated_duids") == 0)))


def accepted_copies(snapshots: DataFrame, key: str = "duid",
                    date_col: str = "snapshot_date") -> DataFrame:
    """Accepted copy dates with their order ``copy_no`` (0 = earliest) and the next accepted date.

    One row per copy date, so the window without a partition works on a table
    the size of the calendar, never on register rows.
    """
    ok = validate_snapshots(snapshots, key, date_col).where("accepted").select(date_col)
    w = Window.orderBy(date_col)
    return ok.select(date_col, (F.row_number().over(w) - 1).alias("copy_no"),
                     F.lead(date_col).over(w).alias("next_copy_date"))


def validity_bounds(df: DataFrame, start: str = HISTORY_SEED_START, end: str = OPEN_END) -> DataFrame:
    """Adds constant ``effective_from`` and ``effective_to`` timestamps."""
    return df.withColumns({"effective_from": _ts(start), "effective_to": _ts(end)})


def seed_history(snapshot: DataFrame, start: str = HISTORY_SEED_START,
                 tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Every row of one accepted copy as an open version from ``start``."""
    return validity_bounds(snapshot.select("duid", *tracked), start).select(*HISTORY_COLUMNS)


def build_history(snapshots: DataFrame, start: str = HISTORY_SEED_START,
                  tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """The full history from every accepted copy, as if merged one copy at a time in date order.

    Per unit, ordered by copy number: a version starts where the unit was absent
    from the previous accepted copy or its attributes changed; it ends at the
    date of the first accepted copy after its last one, or stays open. The
    earliest accepted copy's versions start at ``start``.
    """
    copies = accepted_copies(snapshots)
    rows = snapshots.join(F.broadcast(copies), "snapshot_date").select(
        "duid", *tracked, "snapshot_date", "copy_no", "next_copy_date")
    w = Window.partitionBy("duid").orderBy("copy_no")
    prev = rows.select("*", F.lag("copy_no").over(w).alias("_prev_no"),
                       *[F.lag(a).over(w).alias(f"_prev_{a}") for a in tracked])
    starts = prev.withColumn("_starts", (
        F.col("_prev_no").isNull() | (F.col("_prev_no") != F.col("copy_no") - 1)
        | ~_same("", "_prev_", tracked)).cast("int"))
    numbered = starts.withColumn(
        "_version", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = numbered.groupBy("duid", "_version").agg(
        F.min_by(F.struct(*tracked), "copy_no").alias("_attrs"),
        F.min("copy_no").alias("_first_no"),
        F.min("snapshot_date").alias("_first_date"),
        F.max_by("next_copy_date", "copy_no").alias("_end_date"),
    )
    return versions.select(
        "duid", *[F.col(f"_attrs.{a}").alias(a) for a in tracked],
        F.when(F.col("_first_no") == 0, _ts(start)).otherwise(F.col("_first_date").cast("timestamp"))
        .alias("effective_from"),
        F.coalesce(F.col("_end_date").cast("timestamp"), _ts(OPEN_END)).alias("effective_to"),
    ).select(*HISTORY_COLUMNS)


def latest_accepted(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of the latest accepted copy, rows of the accepted copies before it).

    The latest accepted copy is the one without a next accepted date.
    """
    copies = accepted_copies(snapshots).withColumn("_is_last", F.col("next_copy_date").isNull())
    tagged = snapshots.join(F.broadcast(copies), "snapshot_date")
    latest = tagged.where("_is_last").drop("copy_no", "next_copy_date", "_is_last")
    earlier = tagged.where(~F.col("_is_last")).drop("copy_no", "next_copy_date", "_is_last")
    return latest, earlier


def open_versions(history: DataFrame) -> DataFrame:
    """Versions still open (the register as the history holds it now)."""
    return history.where(F.col("effective_to") == _ts(OPEN_END))


def classify_changes(history: DataFrame, snapshot: DataFrame,
                     tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Each unit of the copy or with an open version: new, changed, deleted or unchanged.

    Columns: duid, change_type, then the copy's attributes (``new_*``) and the
    open version's (``old_*`` plus ``old_effective_from``).
    """
    old = open_versions(history).select(
        F.col("duid").alias("_old_duid"), *[F.col(a).alias(f"old_{a}") for a in tracked],
        F.col("effective_from").alias("old_effective_from"))
    new = snapshot.select(F.col("duid").alias("_new_duid"), *[F.col(a).alias(f"new_{a}") for a in tracked])
    both = new.join(old, new["_new_duid"] == old["_old_duid"], "full_outer")
    kind = (F.when(F.col("_old_duid").isNull(), "new")
            .when(F.col("_new_duid").isNull(), "deleted")
            .when(_same("new_", "old_", tracked), "unchanged")
            .otherwise("changed"))
    return both.select(F.coalesce("_new_duid", "_old_duid").alias("duid"), kind.alias("change_type"),
                       *[f"new_{a}" for a in tracked], *[f"old_{a}" for a in tracked],
                       "old_effective_from")


def merge_actions(history: DataFrame, snapshot: DataFrame, at: str,
                  tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """The versions one merge writes: ``closed`` open versions of changed or deleted units
    (ending at ``at``) and ``opened`` versions of new or changed units (from ``at``)."""
    changes = classify_changes(history, snapshot, tracked)
    t = _ts(at)
    closed = changes.where(F.col("change_type").isin("changed", "deleted")).select(
        F.lit("closed").alias("action"), "duid", *[F.col(f"old_{a}").alias(a) for a in tracked],
        F.col("old_effective_from").alias("effective_from"), t.alias("effective_to"))
    opened = changes.where(F.col("change_type").isin("new", "changed")).select(
        F.lit("opened").alias("action"), "duid", *[F.col(f"new_{a}").alias(a) for a in tracked],
        t.alias("effective_from"), _ts(OPEN_END).alias("effective_to"))
    return closed.unionByName(opened).select("action", *HISTORY_COLUMNS)


def check_snapshot(snapshot: DataFrame) -> None:
    """Raises SnapshotRejected for an empty copy or one with a null or repeated unit."""
    stats = snapshot.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("duid").isNull()).alias("nulls"),
                         F.count_distinct("duid").alias("units")).first()
    if stats["rows"] == 0:
        raise SnapshotRejected("empty register copy would close every unit")
    if stats["nulls"] or stats["units"] != stats["rows"]:
        raise SnapshotRejected("register copy has null or repeated unit codes")


def latest_change(history: DataFrame) -> object:
    """The latest instant the history records a change at (a start, or an end before OPEN_END)."""
    row = history.agg(F.max("effective_from").alias("f"),
                      F.max(F.when(F.col("effective_to") < _ts(OPEN_END), F.col("effective_to"))).alias("t")).first()
    vals = [v for v in (row["f"], row["t"]) if v is not None]
    return max(vals) if vals else None


def checked_actions(history: DataFrame, snapshot: DataFrame, at: str,
                    tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """What merging one copy at ``at`` writes; raises SnapshotRejected for a copy that must not be merged."""
    check_snapshot(snapshot)
    actions = merge_actions(history, snapshot, at, tracked)
    if not actions.isEmpty():
        at_ts = snapshot.sparkSession.range(1).select(_ts(at).alias("t")).first()["t"]
        last = latest_change(history)
        if last is not None and at_ts <= last:
            raise SnapshotRejected(f"change at {at} is not after the latest recorded change {last}")
    return actions


def merge_snapshot(history: DataFrame, snapshot: DataFrame, at: str,
                   tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """History after applying one accepted copy at instant ``at``.

    Inserts new (and returning) units, closes and reopens changed units, closes
    deleted units; closed history is untouched. Reapplying the copy that is
    already in effect writes nothing. A copy with changes at an instant not
    after the latest recorded change is rejected, as is an empty copy or one
    with null or repeated units. The checks run small aggregations over the
    dimension, never over facts.
    """
    actions = checked_actions(history, snapshot, at, tracked)
    if actions.isEmpty():
        return history
    closed = actions.where(F.col("action") == "closed").select("duid", "effective_from",
                                                               F.col("effective_to").alias("_closed_to"))
    kept = (history.join(closed, ["duid", "effective_from"], "left")
            .withColumn("effective_to", F.coalesce("_closed_to", "effective_to")).drop("_closed_to"))
    opened = actions.where(F.col("action") == "opened").drop("action")
    return kept.select(*HISTORY_COLUMNS).unionByName(opened.select(*HISTORY_COLUMNS))


def history_differences(before: DataFrame, after: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Time ranges (duid, effective_from, effective_to) in which two histories give a unit other attributes.

    A missing version counts as one whose attributes are all null. Each unit's time is cut at
    every start and end of a version in either history, so both are constant within a piece.
    """
    cuts = before.select("duid", F.explode(F.array("effective_from", "effective_to")).alias("effective_from")).union(
        after.select("duid", F.explode(F.array("effective_from", "effective_to")))).distinct()
    w = Window.partitionBy("duid").orderBy("effective_from")
    pieces = cuts.withColumn("effective_to", F.lead("effective_from").over(w)).where("effective_to is not null")
    old = point_in_time_join(pieces, before, attributes, time_col="effective_from").withColumnsRenamed({a: f"_old_{a}" for a in attributes})
    both = point_in_time_join(old, after, attributes, time_col="effective_from")
    return both.where(~_same("_old_", "", attributes)).select("duid", "effective_from", "effective_to")


def versions_at(history: DataFrame, at: str) -> DataFrame:
    """Each unit's version valid at instant ``at`` (a version starting exactly at ``at`` counts)."""
    t = _ts(at)
    return history.where((F.col("effective_from") <= t) & (t < F.col("effective_to")))


def owner_changes(history: DataFrame) -> DataFrame:
    """Owner changes between back-to-back versions of one unit (case counts; no pair across a gap).

    The next version by start is the only one that can begin where a version
    ends, since versions never overlap, so a ``lead`` replaces a self-join.
    """
    w = Window.partitionBy("duid").orderBy("effective_from")
    nxt = history.select("duid", "owner", "effective_to",
                         F.lead("effective_from").over(w).alias("_next_from"),
                         F.lead("owner").over(w).alias("_next_owner"))
    return nxt.where((F.col("_next_from") == F.col("effective_to"))
                     & ~F.col("owner").eqNullSafe(F.col("_next_owner"))).select(
        "duid", F.col("effective_to").alias("changed_at"),
        F.col("owner").alias("old_owner"), F.col("_next_owner").alias("new_owner"))


def overlapping_versions(history: DataFrame) -> DataFrame:
    """Pairs of versions of one unit whose ranges share an instant (empty for a sound history).

    A running maximum of earlier ends flags the versions that overlap something
    before them; only those are paired, so a sound history does no pairing work.
    Versions are numbered per unit so that two versions with equal starts pair
    once and no version pairs with itself.
    """
    w = Window.partitionBy("duid").orderBy("effective_from", "effective_to", *TRACKED_ATTRIBUTES)
    numbered = history.select("duid", "effective_from", "effective_to",
                              F.row_number().over(w).alias("_vid"),
                              F.max("effective_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
                              .alias("_max_prev_to"))
    flagged = numbered.where(F.col("_max_prev_to") > F.col("effective_from"))
    b = flagged.select("duid", F.col("effective_from").alias("effective_from_b"), F.col("_vid").alias("_vid_b"))
    a = numbered.select("duid", F.col("effective_from").alias("effective_from_a"),
                        F.col("effective_to").alias("_to_a"), F.col("_vid").alias("_vid_a"))
    pairs = b.join(a, "duid").where((F.col("_vid_a") < F.col("_vid_b"))
                                    & (F.col("_to_a") > F.col("effective_from_b")))
    return pairs.select("duid", "effective_from_a", "effective_from_b").distinct()
