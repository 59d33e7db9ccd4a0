"""The corpus queries by name; each takes (spark, tables_dir) and covers its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import benchmark_overlap as overlap
from gridledger.llm import filter_audit, fingerprints, mixing, near_vectors, page_text, quality, repeats, sharding
from gridledger.llm import languages as language_model
from gridledger.llm import shingle_join as similar
from gridledger.llm import token_counts as tokens

TOKEN_LIMIT = 512


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what a query returns."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty contiguous shards of the documents with nearly equal bytes."""
    plan = sharding.shard_plan(table(spark, tables_dir, "documents"), 40)
    return plan.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix to target weights takes from each document."""
    sizes = mixing.sized(table(spark, tables_dir, "documents"))
    mixed = mixing.with_copies(sizes, mixing.plan_mix(sizes))
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose second half comes from the next document."""
    pairs = fingerprints.next_texts(table(spark, tables_dir, "documents"))
    pairs = pairs.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited_text", F.expr("concat(left(text, cast(n_chars - n_chars div 2 as int)), left(next_text, cast(n_chars div 2 as int)))"))
    return fingerprints.compare_versions(pairs).select(
        F.col("key").alias("doc_id"), "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from labels of the documents not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out())
    model = quality.fit_quality(docs.join(labels, "doc_id"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_model.fit_languages(docs.where(~held_out()))
    found = language_model.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_texts(pages).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = overlap.find_benchmark(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document it is linked to by texts alike in three of four shingles."""
    return similar.join_shingles(table(spark, tables_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    return repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("kept")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vectors each embedding is linked to by a cosine of 0.95 or more, and the group it falls in."""
    return near_vectors.link_vectors(table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order, on their own and together."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
