"""Point-in-time join of facts to the dimension version valid at each fact's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def point_in_time_join(facts: DataFrame, history: DataFrame, attrs: Sequence[str],
                       key: str = "duid", time_col: str = "interval_datetime",
                       matched_flag: str | None = None) -> DataFrame:
    """Left join attaching the version with the same ``key`` and
    ``effective_from <= time < effective_to``; unmatched facts keep null attributes.

    The equality on the key keeps this a hash join with the range as a residual
    condition. Spark broadcasts the history if its size in bytes allows; a larger
    one is shuffled with the facts and adaptive execution splits a hot key. With
    non-overlapping versions each fact matches at most once, so the fact count
    is kept. ``matched_flag`` names an optional boolean column telling whether a
    version was found.
    """
    dim = history.select(F.col(key).alias("_dim_key"), *attrs, F.col("effective_from").alias("_from"),
                         F.col("effective_to").alias("_to"))
    t = F.col(time_col)
    cond = (F.col(key) == F.col("_dim_key")) & (t >= F.col("_from")) & (t < F.col("_to"))
    fact_cols = [c for c in facts.columns if c not in attrs]
    joined = facts.select(*fact_cols).join(dim, cond, "left")
    extra = [F.col("_dim_key").isNotNull().alias(matched_flag)] if matched_flag else []
    return joined.select(*fact_cols, *attrs, *extra)
