"""Session settings and the shared storage folder the jobs write to.

Times in the feeds are market wall-clock times with no zone. They are held as
Spark timestamps in a session whose time zone is UTC, so that text, timestamp
and date conversions never shift them.

Jobs that store tables (bronze, silver, history, enriched) write under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session that
leaves it unset gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

MARKET_TIME_ZONE = "UTC"

# Settings a job wants on any cluster: adaptive re-planning and skew splitting for
# hot units or regions. Feed rows take some 25 times more memory than in Parquet, so tasks
# read and write smaller pieces than Spark's defaults; a sort then fits in memory, and a large
# dispatch date is written by several tasks. Spark's window group limit stays on: it
# keeps one survivor per grain key in each input split before the shuffle, so a
# key repeated millions of times never lands whole in one task. Shuffles start with many
# partitions, of which Spark joins small ones, so a task's share does not grow with the input.
# Writes partitioned by date keep a file open for each date instead of sorting their rows.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": MARKET_TIME_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "8388608",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16777216",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1024",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


def build_session(master: str = "local[*]", app_name: str = "gridledger",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the library's recommended settings (used by tests and scripts)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_market_settings(spark)
    return spark


def apply_market_settings(spark: SparkSession) -> None:
    """Pin the session to market wall-clock time and adaptive execution."""
    for k, v in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or a private one for an unset local session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="gridledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job run's tables."""
    return f"{shared_root(spark)}/gridledger/{name}-{uuid.uuid4().hex[:12]}"
