"""Small ordered blocks of rows by a key, found with one thin pass over the key column.

Order-dependent work (running sums, the neighbour of a row) needs rows in key
order, but never all of them in one task. Blocks cut the order into runs of a few
rows whose first keys are known to the planner, so every later pass places a row
by comparing its key with those, without another sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 64
MAX_BLOCKS = 65_536


def block_tops(rows: DataFrame, key: str, block_rows: int = BLOCK_ROWS, max_blocks: int = MAX_BLOCKS) -> list:
    """The largest key of each block, descending.

    Blocks hold about `block_rows` rows, or more where the table would need over
    `max_blocks` of them. Null keys are left out; an empty table has no blocks.
    """
    every = max(block_rows, -(-rows.count() // max_blocks))
    in_order = (rows.select(F.col(key).alias("top")).where("top is not null")
                .repartitionByRange(F.desc("top")).sortWithinPartitions(F.desc("top"))
                .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    tops = in_order.where(F.col("place") % every == 0).select("top").distinct().collect()
    return sorted((r.top for r in tops), reverse=True)


def block_of(key: Column, tops: list) -> Column:
    """The number of tops at or above the key: 1 for the block of the largest keys, 0 for a null key.

    A binary search: steps of halving length move forward while the top there is
    still at or above the key.
    """
    if not tops:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(tops).bit_length()))]
    table = F.lit(tops)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) >= key, at + step).otherwise(at))
