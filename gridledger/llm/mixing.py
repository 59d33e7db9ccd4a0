"""Mixes text sources to target weights by capped water-filling.

Each source gets a share of the mix by its weight, but no more than a number of
epochs over its own words. What a capped source cannot take goes to the others by
weight until none is above its cap. Documents are then repeated a whole number
of times, and a seeded random part of each source once more, so that the words
taken come within one document of the source's target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.storage import saved

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS, BUCKET_BITS = 50, 12
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(key: Column, seed: int) -> Column:
    """A seeded pseudo-random whole number for each key, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - DRAW_BITS)


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds each source's target to rows of (source, source_size).

    Weights repeat over the sources in code point order, null last. Sorted by cap
    over weight, the capped sources come first, and the level that the others
    share follows from running sums; this is where repeated redistribution ends.
    A source without words gets target 0.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # one row per source
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    weighed = sources.select("*", F.get(F.lit([float(w) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
                             (F.col("source_size") * float(max_epochs)).alias("cap"), F.sum("source_size").over(Window.partitionBy()).alias("total"))
    capped_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.col("total") - capped_before) / weight_left)
    below = F.col("cap") > F.col("level") * F.col("weight")
    level = F.max(F.when(below, F.col("level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.when(below, level * F.col("weight")).otherwise(F.col("cap")).alias("target"))


def plan_mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """From rows of (source, size, draw), one row per source: its size, target, whole repetitions and last draw repeated once more.

    The cut through a source's seeded order is found without sorting the source:
    word sums over buckets of draws say in which bucket it falls, and only that
    bucket is put in order.
    """
    sizes = sizes.withColumn("bucket", F.shiftright("draw", DRAW_BITS - BUCKET_BITS))
    buckets = saved(sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    targets = saved(targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
                    .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (buckets.withColumn("words_before", F.coalesce(F.sum("words").over(before), F.lit(0))).alias("b")
            .join(targets.alias("t"), F.expr("b.source <=> t.source and rest > 0 and words_before <= rest and rest < words_before + words"))
            .selectExpr("b.source as cut_source", "bucket as cut_bucket", "rest - words_before as missing"))
    cuts = saved(cuts)
    inside = Window.partitionBy("cut_source").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (sizes.join(cuts, F.expr("source <=> cut_source and bucket = cut_bucket"))
            .withColumn("upto", F.sum("size").over(inside))
            .groupBy("cut_source").agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("missing"), F.col("draw"))).alias("last_draw")))
    cuts = cuts.alias("c").join(last.alias("l"), F.expr("c.cut_source <=> l.cut_source"), "left").selectExpr(
        "c.cut_source", f"coalesce(last_draw, shiftleft(cut_bucket, {DRAW_BITS - BUCKET_BITS}) - 1) as last_draw")
    return saved(targets.join(cuts, F.expr("source <=> cut_source"), "left").select("source", "source_size", "target", "whole", F.coalesce("last_draw", F.lit(-1)).alias("last_draw")))


def with_copies(rows: DataFrame, plan: DataFrame, source: str = "source", draws: str = "draw") -> DataFrame:
    """Adds to each row its source's source_size and target, and the copies the mix takes of it (from 0 to the epoch limit)."""
    plan = plan.withColumnRenamed("source", "_source")
    if plan.count() <= BROADCAST_SOURCES:  # short rows; a longer table is joined by a shuffle
        plan = F.broadcast(plan)
    copies = F.col("whole") + F.when(F.col(draws) <= F.col("last_draw"), 1).otherwise(0)
    return rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn("copies", copies.cast("int")).drop("_source", "whole", "last_draw")


def sized(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED) -> DataFrame:
    """Rows of (key, source, size in words, draw), stored once so that the texts are counted once."""
    return saved(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), draw(F.col(key), seed).alias("draw")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: the rows and columns of `docs`, each as often as the mix takes it.

    Null is a source of its own. Documents without words weigh nothing; they are
    repeated like others of their source, and never beyond its limit. Rows of one key get the same draw. An
    empty table stays empty.
    """
    plan = plan_mix(sized(docs, key, text, source, seed), weights, max_epochs)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("of_source"), draw(F.col(key), seed).alias("draw"))
    copies = with_copies(rows, plan, "of_source")
    return copies.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
