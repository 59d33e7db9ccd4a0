"""Lines of landing files that do not fit the declared columns; the files are made up for the tests."""

from __future__ import annotations

import os

from gridledger.plans.quarantine import load_fitting_lines, read_quarantine
from gridledger.schemas import UNIT_DISPATCH_CSV
from gridledger.sources.tables import read_table

GOOD = ["2024-01-01 00:05:00,A,R1,1.5,9,WIND", "not a time,B,R1,NaN,,", '2024-01-01 00:10:00,"A,1",R1,,9,WIND']
BAD = {
    "2024-01-01 00:15:00,A,R1,n/a,9,WIND": ("A", "bad_number", "dispatch_mw"),
    "2024-01-01 00:20:00,A,R1,1,9x,WIND": ("A", "bad_number", "availability_mw"),
    "2024-01-01 00:25:00,A ,R1,1,234.5,9,WIND": ("A ", "field_count", None),
    "2024-01-01 00:30:00,,R1": (None, "field_count", None),
}


def test_lines_that_do_not_fit_are_set_aside_whole(spark, workdir):
    def load(name, lines):
        os.makedirs(f"{workdir}/landing", exist_ok=True)
        with open(f"{workdir}/landing/{name}", "w") as file:
            file.write("\n".join([",".join(UNIT_DISPATCH_CSV.fieldNames()), *lines]) + "\n")
        return load_fitting_lines(spark, f"{workdir}/landing", [name], UNIT_DISPATCH_CSV, f"{workdir}/bronze", f"{workdir}/quarantine", ingestion_date="2024-01-02")

    assert read_quarantine(spark, f"{workdir}/quarantine").count() == 0
    repeated = next(iter(BAD))
    assert load("a.csv", [*GOOD, *BAD, "", repeated]) == 5
    rows = read_quarantine(spark, f"{workdir}/quarantine").collect()
    assert sorted(r.line for r in rows) == sorted([*BAD, repeated])
    assert {r.line: (r.series_id, r.reason, r.bad_fields) for r in rows} == BAD
    assert {r.source_file_name for r in rows} == {"a.csv"} and {r.interval_datetime for r in rows} == {line[:19] for line in BAD}
    loaded = read_table(spark, f"{workdir}/bronze").collect()
    assert sorted((r.duid, str(r.dispatch_mw)) for r in loaded) == [("A", "1.5"), ("A,1", "None"), ("B", "nan")]

    assert load("a.csv", GOOD) == 0  # the file was mended
    assert read_quarantine(spark, f"{workdir}/quarantine").count() == 0
    assert read_table(spark, f"{workdir}/bronze").count() == 3
