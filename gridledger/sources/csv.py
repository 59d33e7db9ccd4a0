"""CSV scans of landed feed files, and lineage stamping.

- ``read_csv_inferred``: header plus type inference (an extra pass over the
  data; for exploration only).
- ``read_csv_declared``: the declared schema, with the header checked against
  the declared names so swapped columns fail instead of loading by position.
- ``scan_csv_checked``: a whole landing tree with the declared schema; files
  whose header differs are skipped and reported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader and writer options that keep text exact: no trimming, null as an empty
# field, NaN spelt NaN, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
    "encoding": "UTF-8",
}


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Header CSV with inferred column types."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def read_csv_declared(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                      recursive: bool = False, bad_line: str | None = None) -> DataFrame:
    """Header CSV typed by ``schema``; a file whose header names differ raises at read time.

    Interval times stay text; numbers that do not parse become null. ``bad_line`` names a text
    column of ``schema`` that takes the whole line where it does not fit the other columns.
    """
    reader = (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
              .option("mode", "PERMISSIVE").schema(schema))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if bad_line:
        # Without all columns the reader could not tell a line with fields too many or too few.
        reader = reader.option("columnNameOfCorruptRecord", bad_line).option("columnPruning", "false")
    return reader.csv(path)


def relative_path(root: str, path_col: Column) -> Column:
    """The file path with the landing root (and any scheme prefix before it) removed."""
    bare_root = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    found = F.instr(path_col, bare_root)  # a plain search, as this runs for every row
    return F.when(found > 0, F.substr(path_col, found + F.lit(len(bare_root)))).otherwise(path_col)


def stamp_ingestion_date(df: DataFrame, on: object = None) -> DataFrame:
    """Adds the load date: today, or ``on`` when replaying an earlier load."""
    return df.withColumn("ingestion_date", F.current_date() if on is None else F.lit(on).cast("date"))


def stamp_lineage(df: DataFrame, root: str, ingestion_date: object = None,
                  ingested_at: object = None) -> DataFrame:
    """Adds source_file_name (relative to ``root``), ingestion_date and ingested_at.

    Without explicit values the load clock is the current date and time; a
    replay passes the recorded ones.
    """
    ing_date = F.current_date() if ingestion_date is None else F.lit(ingestion_date).cast("date")
    ing_at = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumns({
        "ingestion_date": ing_date,
        "source_file_name": relative_path(root, F.col("_metadata.file_path")),
        "ingested_at": ing_at,
    })


def stamp_from_manifest(df: DataFrame, root: str, manifest: DataFrame, ingestion_date: object = None,
                        ingested_at: object = None) -> DataFrame:
    """Adds lineage with each file's load clock taken from ``manifest``
    (source_file_name, ingestion_date, ingested_at), as when replaying recorded loads.

    A file the manifest does not list gets ``ingestion_date``/``ingested_at``,
    or the current clock. The manifest has one row per file, so it is sent to every task:
    shuffling the rows to it would gather each file, however large, in one.
    """
    rel = df.withColumn("source_file_name", relative_path(root, F.col("_metadata.file_path")))
    m = manifest.select("source_file_name", F.col("ingestion_date").alias("_m_date"),
                        F.col("ingested_at").alias("_m_at"))
    default_date = F.current_date() if ingestion_date is None else F.lit(ingestion_date).cast("date")
    default_at = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return (rel.join(F.broadcast(m), "source_file_name", "left")
            .withColumn("ingestion_date", F.coalesce("_m_date", default_date))
            .withColumn("ingested_at", F.coalesce("_m_at", default_at)).drop("_m_date", "_m_at"))


def _header_text_ok(header: Column, schema: T.StructType) -> Column:
    """True when a header line names exactly the declared columns in order."""
    names = [f.name for f in schema.fields]
    parsed = F.from_csv(header, ", ".join(f"`{n}_` STRING" for n in names + ["extra"]),
                        {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    ok: Column = parsed[f"extra_"].isNull()
    for n in names:
        ok = ok & (parsed[f"{n}_"] == F.lit(n))
    return F.coalesce(ok, F.lit(False))


def scan_csv_checked(spark: SparkSession, root: str, schema: T.StructType,
                     glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """All CSV files under ``root`` typed by ``schema``, but for those with another header.

    Returns (rows, rejected): rows of files whose first line is exactly the
    declared header, with ``source_file_name`` relative to ``root``; and one row
    per other file (source_file_name, header) for reporting. Headers are checked
    first, in the split that starts a file; only accepted files are then read as CSV.
    """
    reader = spark.read.option("lineSep", "\n")
    reader = reader.option("recursiveFileLookup", "true") if glob is None else reader
    lines = (reader.text(root if glob is None else f"{root}/{glob}")
             .select(F.regexp_replace("value", "\r$", "").alias("value"), F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos")))
    firsts = lines.where(F.col("_block") == 0).groupBy("_file").agg(F.min_by("value", "_pos").alias("header"))
    name = relative_path(root, F.col("_file")).alias("source_file_name")
    checked = firsts.select("_file", name, "header", _header_text_ok(F.col("header"), schema).alias("_ok")).collect()  # one row a file
    rejected = spark.createDataFrame([(r["source_file_name"], r["header"]) for r in checked if not r["_ok"]],
                                     "source_file_name string, header string")
    good = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(r["_file"])) for r in checked if r["_ok"]]
    if not good:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("source_file_name", T.StringType())])), rejected
    rows = read_csv_declared(spark, good, schema)
    return rows.select(*schema.fieldNames(), relative_path(root, F.col("_metadata.file_path")).alias("source_file_name")), rejected
