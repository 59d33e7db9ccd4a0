"""One row per grain key, chosen by the newest delivery.

The survivor order is total: the latest load date, then load time, then the
greatest file name, then the greatest measures (NaN above every number, nulls
last). Because it is total, the survivor does not depend on how rows are split
into tasks or batches, and the correction audit can name the kept value with a
``max_by`` on the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Survivor order of a dispatch reading; the last two only settle exact ties.
DISPATCH_SURVIVOR_ORDER = ("ingestion_date", "ingested_at", "source_file_name",
                           "dispatch_mw", "availability_mw", "region_id", "fuel_type")

# Survivor order of a regional price reading.
DEMAND_SURVIVOR_ORDER = ("ingestion_date", "ingested_at", "source_file_name",
                         "rrp", "total_demand_mw", "scheduled_generation_mw")


def survivor_order(order_by: Sequence[str]) -> list[Column]:
    """Descending, nulls last; Spark orders NaN above every number."""
    return [F.col(c).desc_nulls_last() for c in order_by]


def survivor_key(order_by: Sequence[str]) -> Column:
    """A struct whose maximum is the survivor (struct order puts nulls lowest, NaN highest)."""
    return F.struct(*[F.col(c) for c in order_by])


def dedupe_on_grain(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keeps the first row per ``keys`` in survivor order.

    One shuffle on the grain keys and a sort within each task; groups are tiny
    (one grain key), so a hot unit or region spreads over many tasks. Spark
    plans the rank-1 filter as a window group limit on both sides of the
    shuffle, so repeats of one key are cut to one row per input split before
    they move, and a key repeated millions of times stays cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*survivor_order(order_by))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
