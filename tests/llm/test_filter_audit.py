"""The filter audit against its reference SQL and hand-made rows."""

from __future__ import annotations

import duckdb
import pytest
from gridledger.llm import filter_audit, queries


def reference(documents: str, labels: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql(f"create view documents as {documents}")
    con.sql(f"create view labels as {labels}")
    return sorted(con.sql(queries.reference_sql("filter_interactions")).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_reference_sql(spark, data_dir, folder):
    found = queries.filter_interactions(spark, f"{data_dir}/{folder}")
    expected = reference(*(f"select * from '{data_dir}/{folder}/{name}.parquet'" for name in ("documents", "labels")))
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_copies_count_once_as_original(spark):
    docs = spark.createDataFrame([(3, "a b", "x", 1), (1, "a b", "y", 1), (2, "a b", "x", 1), (4, None, None, 1), (5, "", None, 1), (None, "", "x", 1)],
                                 "doc_id long, text string, lang string, mask int")
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(docs, labels).collect()}
    assert len(rows) == 3 * 600
    first = {part: rows[part, "EABCD", 1] for part in ("x", "y", "")}
    assert {part: (r.kept, r.removed, r.good_lost, r.toxic_lost) for part, r in first.items()} == {"x": (0, 3, 1, 1), "y": (1, 0, 0, 0), "": (1, 1, 0, 0)}
    assert rows["x", "AEBCD", 2].redundant == 3 and rows["x", "AEBCD", 2].shapley == 3 * 60


def test_empty_tables_have_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
