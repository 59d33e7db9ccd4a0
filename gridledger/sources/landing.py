"""The dated landing layout: ``<root>/<feed>/YYYY/MM/DD/<file>.csv``.

Daily files sit in plain year, month and day folders (not ``name=value``
partitions), which suits lifecycle rules and browsing. Writing goes through
Spark's partitioned CSV writer into a staging folder, one task per day, and then
moves each day's single part file to its dated path. Reading a date range lists
only the folders of the days in the range, so files outside it are never
opened.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.sources.csv import CSV_OPTIONS, read_csv_declared
from gridledger.sources.tables import delete_path, list_children, path_exists, rename_path

# Files that a writing task keeps open at once. With so many or fewer it writes rows as they come, without sorting them by file.
OPEN_FILES = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DAY_FOLDERS = r"(\d{4})/(\d{2})/(\d{2})/[^/]+$"


def day_from_path(path_col) -> F.Column:
    """The date named by the YYYY/MM/DD folders of a landing path."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    text = F.concat_ws("-", F.regexp_extract(c, DAY_FOLDERS, 1), F.regexp_extract(c, DAY_FOLDERS, 2),
                       F.regexp_extract(c, DAY_FOLDERS, 3))
    return F.try_to_date(text, "yyyy-MM-dd")


def day_folder(day: dt.date) -> str:
    return f"{day.year:04d}/{day.month:02d}/{day.day:02d}"


def write_csv_files(df: DataFrame, root: str, path_col: str, columns: list[str],
                    order_by: list[str] | None = None) -> DataFrame:
    """Writes one header CSV per distinct relative path in ``path_col``, at ``<root>/<path>``.

    ``columns`` are written in order (optionally sorted by ``order_by`` within
    each file); null is an empty field, NaN is ``NaN`` and text keeps its
    spaces. One task writes each file through Spark's partitioned writer into
    a staging folder, then each file moves to its path, replacing an earlier
    file there. Without ``order_by`` the rows stream through the task, so its memory does
    not grow with the file. Returns one row per file: relative_path and row_count.
    """
    spark = df.sparkSession
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    parts = df.select(*columns, F.col(path_col).alias("_path"), *(order_by or []))
    gathered = parts.repartition("_path")
    if order_by:
        gathered = gathered.sortWithinPartitions("_path", *order_by)
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, "0" if order_by else str(OPEN_FILES))
    try:
        (gathered.select(*columns, "_path").write.options(**CSV_OPTIONS).option("maxRecordsPerFile", 0).partitionBy("_path")
         .mode("overwrite").csv(staging))
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)
    written = []
    for folder in [n for n in list_children(spark, staging) if n.startswith("_path=")]:
        rel = unquote(folder[len("_path="):])
        part = [n for n in list_children(spark, f"{staging}/{folder}") if n.startswith("part-")]
        if len(part) != 1:
            raise RuntimeError(f"{rel} was written as {len(part)} files, not one")
        target = f"{root}/{rel}"
        if path_exists(spark, target):
            delete_path(spark, target)
        rename_path(spark, f"{staging}/{folder}/{part[0]}", target)
        written.append(rel)
    delete_path(spark, staging)
    counts = df.groupBy(F.col(path_col).alias("relative_path")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("relative_path").isin(written))


def dated_path(feed: str, day_col: str, file_name: str) -> F.Column:
    """``<feed>/YYYY/MM/DD/<file_name>`` for the date in ``day_col``."""
    return F.concat(F.lit(f"{feed}/"), F.date_format(day_col, "yyyy/MM/dd"), F.lit(f"/{file_name}"))


def write_dated_landing(df: DataFrame, root: str, feed: str, file_name: str, day_col: str,
                        columns: list[str]) -> DataFrame:
    """Writes one header CSV per day at ``<root>/<feed>/YYYY/MM/DD/<file_name>``.

    Rewriting a day replaces that day's file only. Returns one row per file
    written: relative_path and row_count (data lines).
    """
    return write_csv_files(df.withColumn("_landing_path", dated_path(feed, day_col, file_name)), root,
                           "_landing_path", columns)


def scan_dated_landing(spark: SparkSession, root: str, feed: str, schema: T.StructType,
                       start: str, end: str) -> DataFrame:
    """Rows of the day files in [start, end] with a ``trading_day`` column from their folders.

    Only the folders of days in the range are listed and read; a file whose
    header differs from ``schema`` fails the scan.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    folders = [f"{root}/{feed}/{day_folder(d)}" for d in days]
    present = [f for f in folders if path_exists(spark, f)]
    if not present:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("trading_day", T.DateType())]))
    rows = read_csv_declared(spark, present, schema)
    return rows.withColumn("trading_day", day_from_path(F.col("_metadata.file_path")))
