"""Table sinks of the bronze, silver and gold layers, stored as Parquet.

- Fact tables are partitioned (bronze by load date, silver by dispatch date)
  and written with dynamic partition overwrite, so a rerun replaces only the
  partitions it produces and leaves every other day alone.
- Tables replaced whole on each run (generator history) go to a fresh version
  folder; readers take the newest folder whose write committed (Spark's
  ``_SUCCESS`` marker), so a failed write never hides the previous version and
  no job overwrites a path it reads.
- Gold reports are published as views over the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger import schemas


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates ``path`` and its parents where they are missing."""
    fs, p = _jvm_fs(spark, path)
    fs.mkdirs(p)


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Moves ``src`` to ``dst``, creating ``dst``'s parent; replaces nothing."""
    fs, s = _jvm_fs(spark, src)
    _, d = _jvm_fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Deletes a path this library created in the same run (staging folders)."""
    fs, p = _jvm_fs(spark, path)
    fs.delete(p, True)


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Writes ``df`` partitioned by ``partition_col``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(path))


# Up to so many files, on average, a task may write when rows are stored without gathering them by date.
FILES_OF_A_TASK = 4


def scattered(df: DataFrame, partition_col: str) -> bool:
    """Whether the tasks that read ``df`` hold many values of ``partition_col`` each, so that they would write as many small files."""
    held = df.select(F.spark_partition_id().alias("task"), partition_col).distinct().groupBy("task").count()
    return (held.agg(F.avg("count")).first()[0] or 0) > FILES_OF_A_TASK


def write_bronze(df: DataFrame, path: str, fmt: str = "parquet", many_days: bool = False) -> None:
    """Adds landed rows to a bronze table partitioned by load date; rerunning a day replaces it.

    ``many_days`` is for writing many load dates at once (a backfill). Landed rows mostly
    lie together by load date and are stored where they are. Where they do not, they
    are range-partitioned by load date, file and interval first, so each task
    writes a contiguous range and few files, and one large day still spreads
    over several tasks.
    """
    if many_days and scattered(df, "ingestion_date"):
        df = df.repartitionByRange("ingestion_date", "source_file_name", "interval_datetime")
    write_partitioned(df, path, "ingestion_date", fmt)


def write_silver(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Stores a silver fact partitioned by dispatch date, replacing the dates it holds."""
    write_partitioned(df, path, "dispatch_date", fmt)


def empty_partition(table: DataFrame, path: str, partition_col: str, value, fmt: str = "parquet") -> None:
    """Replaces one partition of the stored table at ``path`` by one without rows."""
    nothing = table.sparkSession.createDataFrame([], table.drop(partition_col).schema)
    overwrite_table(nothing, f"{path}/{partition_col}={value}", fmt)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces a whole table; ``df`` must not read ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_version(df: DataFrame, root: str, version: str, fmt: str = "parquet") -> str:
    """Writes ``df`` as version ``version`` of the table at ``root`` and returns its folder.

    A version that already committed is kept as is (reruns are harmless); one
    left incomplete by a failed run is written again.
    """
    spark = df.sparkSession
    folder = f"{root}/{version}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return folder
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).save(folder)
    return folder


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the versions whose write committed, in version order."""
    return [n for n in list_children(spark, root) if path_exists(spark, f"{root}/{n}/_SUCCESS")]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version (names sort in version order), or None."""
    done = committed_versions(spark, root)
    return f"{root}/{done[-1]}" if done else None


def read_latest_version(spark: SparkSession, root: str, schema: T.StructType,
                        fmt: str = "parquet") -> DataFrame:
    """The newest committed version of a versioned table, or an empty frame of ``schema``."""
    folder = latest_version(spark, root)
    if folder is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, folder, schema, fmt)


# Declared layer tables: (database, table, schema, partition column).
LAYER_TABLES = (
    ("bronze", "region_demand_raw", schemas.REGION_DEMAND_BRONZE, "ingestion_date"),
    ("bronze", "unit_dispatch_raw", schemas.UNIT_DISPATCH_BRONZE, "ingestion_date"),
    ("bronze", "reference_generators_raw", schemas.GENERATOR_REGISTER_CSV, None),
    ("silver", "region_demand_interval", schemas.REGION_DEMAND_SILVER, "dispatch_date"),
    ("silver", "unit_dispatch_interval", schemas.UNIT_DISPATCH_SILVER, "dispatch_date"),
    ("silver", "reference_generators_scd2", schemas.GENERATOR_HISTORY, None),
)


def create_layer_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> list[str]:
    """Creates the bronze and silver databases and their typed tables under ``root`` if missing."""
    created = []
    for db, name, schema, part in LAYER_TABLES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part_sql = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({cols}) USING {fmt}{part_sql} "
                  f"LOCATION '{root}/{db}.db/{name}'")
        created.append(f"{db}.{name}")
    return created


def publish_views(spark: SparkSession, views: dict[str, Callable[[], DataFrame] | DataFrame]) -> list[str]:
    """Registers each DataFrame (or builder) as a temporary view resolvable by name in SQL."""
    for name, frame in views.items():
        (frame() if callable(frame) else frame).createOrReplaceTempView(name)
    return list(views)
