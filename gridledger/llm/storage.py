"""Cuts the lineage of a small intermediate table so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridledger.session import shared_root


def saved(rows: DataFrame) -> DataFrame:
    """The same rows, stored in the cluster's shared checkpoint folder and read from there."""
    shared_root(rows.sparkSession)  # a local session without a checkpoint folder gets one here
    return rows.checkpoint()
