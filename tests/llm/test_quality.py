"""Quality scores on made-up prose and junk, and folds and samples of labelled rows."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from ledgerflow.llm.quality import quality_scores
from ledgerflow.llm.samples import balanced, fold

from llm.conftest import ODD_TEXTS, prose


def test_held_out_documents_are_told_apart(spark, documents):
    texts = []
    for k in range(300):
        words = prose(k, 60).split()
        texts.append(" ".join(words) + "." if k % 2 else " ".join(word + "%%%" if k % 4 else f"{word} {word} {word}" for word in words))
    docs = documents([*enumerate(texts), *((1000 + k, text) for k, text in enumerate(ODD_TEXTS)), (None, "no id")])
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(5000, 1), (1001, None)], "doc_id long, quality int")
    rows = quality_scores(docs, labels, fold("doc_id", 5) == 0).collect()
    assert len(rows) == 300 + len(ODD_TEXTS) + 1 and all(0 <= row.score <= 1 for row in rows)
    held = [row for row in rows if row.held_out and row.doc_id < 300]
    assert {row.doc_id for row in held} == {k for k in range(300) if zlib.crc32(str(k).encode()) % 5 == 0}
    assert sum(row.predicted == row.doc_id % 2 for row in held) >= 0.97 * len(held)


def test_without_labels_every_score_is_even(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {row.score for row in quality_scores(documents(["a b", None]), labels, F.lit(False)).collect()} == {0.5}


def test_balanced_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 == 0).cast("int").alias("label"))
    drawn = balanced(rows, "label", 500)
    counts = {row[0]: row[1] for row in drawn.groupBy("label").count().collect()}
    assert counts[1] == 200 and 400 < counts[0] < 600
    assert sorted(drawn.collect()) == sorted(balanced(rows.repartition(7), "label", 500).collect())
