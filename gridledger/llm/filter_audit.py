"""What each quality filter removes in every order of filters, and how much of it another filter would have removed too.

Five filters give each document a mask of the filters it fails. Documents of one part
(a language) with equal masks and labels behave alike under every order, so the orders
are walked once for each such cell, not for each document. A cell folds over all 120
orders and their steps, which gives 600 counters weighted by its documents; those of a
part are added up element by element. A part has at most 128 cells, whatever its size.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
COPY = 1 << FILTERS.index("E")
COUNTERS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_faults(text: Column) -> Column:
    """The filters A to D that a text fails, as bits: too short, repetitive, too many capitals, symbols."""
    def fault(words: Column) -> Column:
        capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
        fails = [F.size(words) < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
                 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text), text.rlike(SYMBOLS)]
        return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))

    return F.get(F.transform(F.array(F.regexp_extract_all(text, F.lit(WORD), 0)), fault), 0)


def mask_cells(docs: DataFrame, labels: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """Numbers of documents by (part, mask, good, toxic).

    Equal texts differ only in filter E, which all but the first of them fail. So copies are
    counted before they are shuffled, all as failing E, and each text's first document is
    then moved to the cell without E.
    """
    read = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    judged = read.select("key", "part", F.unhex(F.sha2("text", 256)).alias("text_hash"), text_faults(F.col("text")).alias("mask"))
    marks = (labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")))
    cell = ["part", "mask", "good", "toxic"]
    marked = judged.join(marks, "key", "left").fillna(False, ["good", "toxic"])
    groups = marked.groupBy("text_hash", *cell).agg(F.count("*").alias("n"), F.min(F.struct(F.col("key").isNull().alias("no_key"), "key")).alias("first"))
    firsts = groups.groupBy("text_hash").agg(F.min(F.struct("first", *cell)).alias("one")).select(*(f"one.{c}" for c in cell))
    moved = firsts.select("part", F.explode(F.array(F.struct("mask", F.lit(1).alias("n")), F.struct((F.col("mask") + COPY).alias("mask"), F.lit(-1).alias("n")))).alias("to"), "good", "toxic")
    copies = groups.select("part", (F.col("mask") + COPY).alias("mask"), "good", "toxic", "n")
    return copies.unionByName(moved.select("part", "to.mask", "good", "toxic", "to.n")).groupBy(*cell).agg(F.sum("n").alias("n")).where("n > 0")


def audit_orders(cells: DataFrame) -> DataFrame:
    """Rows of (part, filter_order, step, counters) for every order of the filters, from mask cells."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = F.lit([[1 << FILTERS.index(letter) for letter in order] for order in orders])
    n, mask = F.col("n"), F.col("mask")

    def counted(when: Column) -> Column:
        return F.when(when, n).otherwise(F.lit(0).cast("long"))

    def step(state: Column, bit: Column) -> Column:
        fails, gone = mask.bitwiseAND(bit) != 0, state["gone"]
        values = [~gone & ~fails, ~gone & fails, gone & fails, mask == bit, ~gone & fails & F.col("good"), ~gone & fails & F.col("toxic")]
        counters = F.struct(*(counted(v).alias(c) for v, c in zip(values, COUNTERS, strict=True)))
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(counters)).alias("steps"))

    kind = "array<struct<" + ",".join(f"{c}:bigint" for c in COUNTERS) + ">>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(kind).alias("steps"))
    walked = cells.select("part", F.flatten(F.transform(steps, lambda order: F.aggregate(order, start, step, lambda end: end["steps"]))).alias("counters"))

    def add(one: Column, other: Column) -> Column:
        return F.zip_with(one, other, lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in COUNTERS)))

    nothing = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(c) for c in COUNTERS)), len(orders) * len(FILTERS))
    summed = walked.groupBy("part").agg(F.aggregate(F.collect_list("counters"), nothing, add).alias("counters"))
    place = F.col("place")
    return (summed.select("part", F.posexplode("counters").alias("place", "at"))
            .select("part", F.get(F.lit(orders), F.floor(place / len(FILTERS)).cast("int")).alias("filter_order"),
                    (place % len(FILTERS) + 1).cast("int").alias("step"), "at.*"))


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per part, order of the five filters and step: kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley.

    `labels` has the columns key, quality and toxic; documents without a label are neither
    good nor toxic, and of repeated labels any that says so counts. A null text is empty and
    a null part an empty string. Of rows that repeat both text and key, one counts as the
    original. Rows without a key count as later copies of those with one. An empty table has no parts.
    `shapley` is what the step's filter removes in all orders together.
    """
    audited = audit_orders(mask_cells(docs, labels, key, text, part)).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    totals = audited.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return audited.join(totals, ["part", "filter"]).select("part", "filter_order", "step", *COUNTERS, "shapley")
