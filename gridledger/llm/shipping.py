"""Makes this library importable in Python workers, which need not have it installed."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import gridledger

_sent: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Sends the package to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        package = Path(gridledger.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='gridledger-')}/gridledger", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _sent.add(context.applicationId)
