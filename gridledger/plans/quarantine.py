"""Loads landing files line by line: lines that fit the declared schema go to bronze, all others to quarantine.

A plain typed read turns a number it cannot read into null and cuts or fills lines with another
number of fields. Here the reader hands such a line over whole, so bronze holds only what was
delivered as declared, and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.plans.loads import distinct_dates
from gridledger.schemas import QUARANTINE
from gridledger.sources.csv import CSV_OPTIONS, read_csv_declared, stamp_from_manifest, stamp_lineage
from gridledger.sources.tables import empty_partition, path_exists, read_table, write_bronze, write_partitioned

LINE = "_line"
LINEAGE = ("ingestion_date", "source_file_name", "ingested_at")


def with_bad_line(schema: T.StructType) -> T.StructType:
    """The schema with a last column that holds a line that does not fit, and is null for one that does."""
    return T.StructType([*schema.fields, T.StructField(LINE, T.StringType())])


def describe_bad_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The lines that do not fit ``schema``, with their first two fields, exact, and what is wrong.

    The reason is ``field_count`` if a line has more or fewer fields than declared, else
    ``bad_number``, as text always fits; ``bad_fields`` then names the fields that are no numbers.
    These must be worked out from the typed columns: Spark reads only the columns that a query
    uses, and finds no fault in the others.
    """
    texts = ", ".join(f"`{name}` STRING" for name in [*schema.fieldNames(), LINE])
    fields = F.from_csv(LINE, texts, {**CSV_OPTIONS, "header": "false", "columnNameOfCorruptRecord": LINE})
    numbers = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    unread = F.concat_ws(",", *(F.when(F.col(name).isNull() & fields[name].isNotNull(), name) for name in numbers))
    wrong_count = fields[LINE].isNotNull()
    first, second = schema.fieldNames()[:2]
    return lines.where(F.col(LINE).isNotNull()).select(
        "source_file_name", fields[first].alias("interval_datetime"), fields[second].alias("series_id"),
        F.when(wrong_count, "field_count").otherwise("bad_number").alias("reason"), F.when(~wrong_count, unread).alias("bad_fields"),
        F.col(LINE).alias("line"), "ingested_at", "ingestion_date")


def load_fitting_lines(spark: SparkSession, landing_root: str, relative_paths: list[str], schema: T.StructType, bronze_path: str,
                       quarantine_path: str, manifest: DataFrame | None = None, ingestion_date=None) -> int:
    """Loads landing CSV files into bronze, and lines that do not fit into a quarantine table; returns how many those are.

    Both tables are partitioned by load date and replace the load dates they carry. Quarantined
    lines are counted while bronze is written; the files are read again only if there are any.
    A file whose header names other columns still fails the load. Blank lines hold no data and
    are skipped. A malformed time is text like any other and no reason for quarantine.
    """
    files = [f"{landing_root}/{path}" for path in relative_paths]
    lines = read_csv_declared(spark, files, with_bad_line(schema), bad_line=LINE)
    if manifest is not None:
        stamped = stamp_from_manifest(lines, landing_root, manifest, ingestion_date)
    else:
        stamped = stamp_lineage(lines, landing_root, ingestion_date)
    counts = Observation()
    counted = stamped.observe(counts, F.count(LINE).alias("bad"))
    write_bronze(counted.where(F.col(LINE).isNull()).select(*schema.fieldNames(), *LINEAGE), bronze_path)

    if path_exists(spark, quarantine_path):  # a file that is loaded again may have been mended
        held = read_table(spark, quarantine_path)
        for day in distinct_dates(held.where(F.col("source_file_name").isin(relative_paths)), "ingestion_date"):
            empty_partition(held, quarantine_path, "ingestion_date", day)
    if counts.get["bad"]:
        write_partitioned(describe_bad_lines(stamped, schema), quarantine_path, "ingestion_date")
    return counts.get["bad"]


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined lines, repeats included (empty if there never were any)."""
    return read_table(spark, quarantine_path, QUARANTINE) if path_exists(spark, quarantine_path) else spark.createDataFrame([], QUARANTINE)
