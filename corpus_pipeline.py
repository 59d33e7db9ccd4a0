"""Prepares a document corpus for training: language, near duplicates, benchmark passages, mix and shards.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. `run` writes what
a stage keeps as Parquet in the cluster's shared folder and reads it back for the next.
Columns of the documents pass through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import benchmark_overlap, languages, mixing, sharding, shingle_join
from gridledger.session import new_workspace

SHARDS = 40
BROADCAST_KEYS = 5_000_000


def keep_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of `docs` for which a condition on the columns that `judge` adds holds."""
    aside = {name: f"_aside_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    judged = judge(docs.withColumnsRenamed(aside)).where(condition)
    return judged.select("doc_id", "text", *aside.values()).withColumnsRenamed({new: old for old, new in aside.items()}).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: null, without letters, or torn between two languages.

    Where no document has a language label, there are no languages to choose from, and all texts with a letter stay.
    """
    model = languages.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return keep_where(docs, lambda rows: languages.identify(rows, model, keep_text=True), f"lang_pred <> '{languages.UNKNOWN}' and not ambiguous")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates. Rows that repeat an id are one document."""
    copies = shingle_join.join_shingles(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    if copies.count() <= BROADCAST_KEYS:  # else both sides are shuffled
        copies = F.broadcast(copies)
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return keep_where(docs, lambda rows: benchmark_overlap.find_benchmark(rows, benchmark, keep_text=True), "not contaminated")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their target weights."""
    return mixing.mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the shard of each document; shards are contiguous and of nearly equal bytes."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmark", without_benchmark),
    ("mixed", mixed),
    ("sharded", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared corpus made from the documents in `tables_dir`."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
