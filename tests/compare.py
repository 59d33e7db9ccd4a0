"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ("unit_dispatch_raw", "region_demand_raw", "generator_snapshots", "mail_messages")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB with the feed tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str, places: int = 6) -> str | None:
    """None when the rows agree as multisets (and column names match), else a short report."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    if list(got_cols) != list(cols):
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    want = normalise(expected, places)
    if got == want:
        return None
    extra, missing = got - want, want - got
    return (f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {list(extra.items())[:3]}; only in sql {list(missing.items())[:3]}")
