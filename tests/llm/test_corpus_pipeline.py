"""The corpus pipeline drops what it should and leaves clean documents alone, on texts made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, workdir):
    rng = random.Random(1)
    words = [a + b for a in ("ba", "ko", "li", "mu", "re", "sta", "ni", "po") for b in ("n", "dor", "vel", "s", "tik", "ma", "gro")]
    clean = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(30))
    texts = [*clean, clean[3], clean[4] + " end", f"{clean[5][:99]} {passage}", None, "123", ""]
    docs = spark.createDataFrame([(i, t, "xx", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")

    found = corpus_pipeline.run(spark, workdir)
    assert found.columns == [*docs.columns, "shard"]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(60))  # one source: taken once each
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(clean))


def test_documents_without_language_labels_are_kept(spark, workdir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слова", None), (3, None, None), (4, "12 !?", None), (5, "", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, workdir)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
