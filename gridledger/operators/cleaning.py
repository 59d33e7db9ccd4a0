"""Typing and cleaning of landed feed rows (bronze -> silver shape).

Cleaning never raises on bad text: malformed times become null and are either
kept (dispatch cleaning, as the reports read it) or filtered and quarantined
with a reason (silver loads).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.time import dispatch_date, parse_interval_time

DEMAND_MEASURES = ("rrp", "total_demand_mw", "scheduled_generation_mw")
DISPATCH_MEASURES = ("dispatch_mw", "availability_mw")


def cast_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Measures as doubles; text that is not a number becomes null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def type_interval(df: DataFrame, text_col: str = "interval_datetime") -> DataFrame:
    """Replaces the interval text by its timestamp (null when malformed) and adds dispatch_date."""
    ts = parse_interval_time(text_col)
    return df.withColumn(text_col, ts).withColumn("dispatch_date", dispatch_date(text_col))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keeps rows whose keys are all present (empty text is present; only null is missing)."""
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def drop_null_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps rows whose measures are all present and not NaN."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def valid_time(text_col: str = "interval_datetime") -> Column:
    """True when the interval text names a real time in the feed's exact format."""
    return parse_interval_time(text_col).isNotNull()


def keep_valid_keys(raw: DataFrame, key: str) -> DataFrame:
    """Landed rows with a valid time and a non-null ``key``, all columns unchanged."""
    return raw.where(valid_time() & F.col(key).isNotNull())


def clean_region_demand(raw: DataFrame) -> DataFrame:
    """Typed demand rows with a valid time and a region; repeats and lineage are kept."""
    typed = type_interval(cast_measures(raw, DEMAND_MEASURES))
    return drop_null_keys(typed, ["interval_datetime", "region_id"])


def clean_unit_dispatch(raw: DataFrame) -> DataFrame:
    """Typed dispatch rows; no row is dropped (bad times become null)."""
    return type_interval(cast_measures(raw, DISPATCH_MEASURES))


def silver_dispatch_rows(raw: DataFrame) -> DataFrame:
    """Typed dispatch rows eligible for silver: valid time and non-null duid."""
    return drop_null_keys(clean_unit_dispatch(raw), ["interval_datetime", "duid"])


def rejected_rows(raw: DataFrame, key: str, missing_reason: str) -> DataFrame:
    """Landed rows silver drops, with ``reason``: ``invalid_time`` first, else ``missing_reason``.

    Repeats give several rows; every landed column is unchanged.
    """
    ok_time = valid_time()
    reason = F.when(~ok_time, F.lit("invalid_time")).when(F.col(key).isNull(), F.lit(missing_reason))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
