"""Publishes stored tables and reports in the catalog, where any session finds them by name.

Tables are external: they point to the folders the jobs write, and dropping one leaves its
files alone. Their partitions are found in the folders when a query is planned, so a load
shows without any repair, and files that a stream did not commit are passed over.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger import schemas

PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"


@dataclass(frozen=True)
class Published:
    """A table by its name in the catalog, with its declared columns."""

    name: str
    schema: T.StructType
    partition: str | None = None


WAREHOUSE = (
    Published("bronze.region_demand_raw", schemas.REGION_DEMAND_BRONZE, "ingestion_date"),
    Published("bronze.unit_dispatch_raw", schemas.UNIT_DISPATCH_BRONZE, "ingestion_date"),
    Published("bronze.reference_generators_raw", schemas.GENERATOR_REGISTER_CSV),
    Published("silver.region_demand_interval", schemas.REGION_DEMAND_SILVER, "dispatch_date"),
    Published("silver.unit_dispatch_interval", schemas.UNIT_DISPATCH_SILVER, "dispatch_date"),
    Published("silver.reference_generators_scd2", schemas.GENERATOR_HISTORY),
    Published("silver.unit_dispatch_enriched", schemas.ENRICHED_DISPATCH, "dispatch_date"),
)
ENRICHED_VIEW = "silver.unit_dispatch_enriched_mv"
REPORT_VIEWS = ("region_price_summary_v", "generation_mix_by_fuel_type_v", "top_10_generators_by_dispatch_volume_v")
OBJECTS = tuple(t.name for t in WAREHOUSE if t.name != "silver.unit_dispatch_enriched") + (ENRICHED_VIEW, *(f"gold.{v}" for v in REPORT_VIEWS))


def described(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog says about a table beside its columns, such as Location and Type."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def publish_table(spark: SparkSession, table: Published, folder: str) -> None:
    """Points the catalog's table to `folder`. A table that holds files of its own is never replaced."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()
    if spark.catalog.tableExists(table.name):
        known = described(spark, table.name)
        if known.get("Type") != "EXTERNAL":
            raise ValueError(f"{table.name} exists and is not an external table")
        if known["Location"].split(":", 1)[-1].replace("//", "/").rstrip("/").endswith(location):
            spark.catalog.refreshTable(table.name)
            return
        spark.sql(f"DROP TABLE {table.name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    before = spark.conf.get(PARTITIONS_IN_CATALOG)
    spark.conf.set(PARTITIONS_IN_CATALOG, "false")
    try:
        spark.sql(f"CREATE TABLE {table.name} ({columns}) USING parquet {f'PARTITIONED BY ({table.partition})' if table.partition else ''} LOCATION '{folder}'")
    finally:
        spark.conf.set(PARTITIONS_IN_CATALOG, before)


def publish_warehouse(spark: SparkSession, folders: dict[str, str]) -> list[str]:
    """Publishes the tables stored in `folders` (by table name) and the reports over them; returns the names of all ten objects.

    The reports are permanent views, so they always show what silver holds. Publishing again changes nothing.
    """
    for database in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in WAREHOUSE:
        publish_table(spark, table, folders[table.name])
    spark.sql(f"CREATE OR REPLACE VIEW {ENRICHED_VIEW} AS SELECT {', '.join(schemas.ENRICHED_COLUMNS)} FROM silver.unit_dispatch_enriched")
    for view in REPORT_VIEWS:
        text = (resources.files("gridledger.plans") / "views" / f"{view}.sql").read_text(encoding="utf-8")
        spark.sql(f"CREATE OR REPLACE VIEW gold.{view} AS {text}")
    return list(OBJECTS)


def warehouse_inventory(spark: SparkSession) -> DataFrame:
    """Rows and partition column of every published object, read by name in a session of its own."""
    reader, partitions = spark.newSession(), {t.name: t.partition for t in WAREHOUSE}
    for option in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        reader.conf.set(option, spark.conf.get(option))
    counted = None
    for name in OBJECTS:
        rows = reader.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("object_name"), "row_count", F.lit(partitions.get(name)).cast("string").alias("partition_column"))
        counted = rows if counted is None else counted.union(rows)
    return spark.createDataFrame(counted.collect(), "object_name string, row_count long, partition_column string")
