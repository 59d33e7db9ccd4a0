"""Contiguous shards of nearly equal bytes, cut from global prefix sums.

Rows are taken in the order of a key. Each small block of that order adds up its
bytes; running totals of the blocks (one short row each) give every block the
bytes before it, and running sums inside the blocks complete the global prefix
sum. A row goes to the shard in whose equal share of all bytes its midpoint
falls, so shards are contiguous and differ by less than one row's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.key_blocks import block_of, block_tops
from gridledger.llm.storage import saved

ROW_BYTES = 16


def row_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) plus a fixed cost per row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def text_checksum(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes; a null text counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def shard_plan(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, size, text_crc32, shard and gapless slot inside the shard.

    Order is key, then checksum, then size, ascending; null keys come last. Rows
    equal in all three are interchangeable. An empty table gives no rows. The
    text itself is never moved.
    """
    tops = block_tops(docs, key)
    thin = docs.select(F.col(key).alias("key"), row_size(F.col(text)).alias("size"), text_checksum(F.col(text)).alias("text_crc32"))
    thin = saved(thin.withColumn("block", block_of(F.col("key"), tops)))

    # Blocks are numbered from the largest keys down, so ascending keys are descending blocks.
    before = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    totals = thin.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    offsets = offsets.withColumnRenamed("block", "of_block")

    inside = Window.partitionBy("block").orderBy("key", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (thin.select("*", F.sum("size").over(inside).alias("upto"), F.count("*").over(inside).alias("place"))
              .join(F.broadcast(offsets), F.col("block") == F.col("of_block")))  # at most MAX_BLOCKS + 1 short rows
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    placed = placed.select("key", "size", "text_crc32", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
                           (F.col("rows_before") + F.col("place") - 1).alias("row"))
    placed = saved(placed)
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row")).withColumnRenamed("shard", "of_shard")
    return (placed.join(F.broadcast(first), F.col("shard") == F.col("of_shard"))  # one row per shard
            .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", column: str = "shard") -> DataFrame:
    """All rows and columns of `docs` with their shard number, without shuffling the texts.

    The plan is reduced to the first row of each shard; a row's shard is found by
    comparing it with those, so rows equal in key, text and size stay together.
    A column already named like the new one is replaced. Null keys go to the last shard.
    """
    plan = shard_plan(docs, shards, key, text).where(F.col(key).isNotNull())
    firsts = plan.groupBy("shard").agg(F.min(F.struct(F.col(key).alias("key"), "text_crc32", "size")).alias("first")).orderBy("shard").collect()
    rows = docs.drop(column).withColumn("_order", F.struct(F.col(key).alias("key"), text_checksum(F.col(text)).alias("text_crc32"), row_size(F.col(text)).alias("size")))
    kind = rows.schema["_order"].dataType.simpleString()
    number = F.lit(0)
    for r in firsts:
        first = F.struct(*(F.lit(value).alias(name) for name, value in r.first.asDict().items())).cast(kind)
        number = F.when(F.col("_order") >= first, F.lit(r.shard)).otherwise(number)
    number = F.when(F.col(key).isNull(), F.lit(shards - 1)).otherwise(number)
    return rows.withColumn(column, number).drop("_order")
