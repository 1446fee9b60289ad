"""Fingerprints against plain winnowing, and the guarantee for shared passages."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.fingerprints import GRAM, WINDOW, chosen_hashes, compare_edits, digest, fingerprint, likeness, places

from llm.conftest import ODD_TEXTS, prose


def test_choices_equal_plain_winnowing(documents):
    texts = [*ODD_TEXTS[:-5], "a" * 60, prose(1, 80), prose(2, 4), "12345678"]
    rows = documents(texts).select("doc_id", fingerprint("text").alias("print")).withColumn("place", places("print")).collect()
    spark = documents([]).sparkSession
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        grams = [bytearray(data[k:k + GRAM]) for k in range(max(len(data) - GRAM + 1, 1))]
        hashes = [x.h for x in spark.createDataFrame([(g,) for g in grams], "g binary").select(F.hash("g").alias("h")).collect()]
        chosen = []
        for k in range(max(len(grams) - WINDOW + 1, 1)):
            place = min(range(k, min(k + WINDOW, len(grams))), key=lambda at: (hashes[at], -at))
            if place + 1 not in chosen:
                chosen.append(place + 1)
        assert row.place == chosen


def test_shared_passages_are_seen_and_equal_texts_agree(documents):
    passage = "this shared passage"[:GRAM + WINDOW - 1] + "xxxx"
    docs = documents([prose(1, 50) + passage + prose(2, 50), prose(3, 50) + passage + prose(4, 50), prose(5, 50), prose(5, 50), None, ""])
    rows = docs.select("doc_id", chosen_hashes(fingerprint("text")).alias("a")).withColumn("digest", digest("a"))
    pairs = {(x.doc_id, x.other): x.near for x in rows.join(rows.select(F.col("doc_id").alias("other"), F.col("a").alias("b")))
             .select("doc_id", "other", likeness("a", "b").alias("near")).collect()}
    assert 0 < pairs[0, 1] < 0.2 and pairs[2, 3] == 1 and pairs[4, 5] == 1
    assert len({row.digest for row in rows.collect()}) == 4


@pytest.mark.parametrize("bucket_rows", [2000, 3, 1])
def test_edited_and_next_documents(documents, bucket_rows):
    texts = [*ODD_TEXTS, *(prose(k, 20 + k) for k in range(12))]
    ids = [3 * k - 7 for k in range(len(texts))]
    rows = list(zip(ids, texts, strict=True))
    found = compare_edits(documents(rows[::-1], extra=("print", "top")), lambda text, after: F.concat(text, after), bucket_rows).collect()
    wanted = [(doc, text or "", texts[k - 1] or "") for k, (doc, text) in enumerate(rows)]
    plain = documents([]).sparkSession.createDataFrame([(*row, row[1] + row[2]) for row in wanted], "doc_id long, text string, after string, both string")
    plain = plain.select("doc_id", *[chosen_hashes(fingerprint(name)).alias(name) for name in ("text", "after", "both")])
    near = {row.doc_id: (row.a, row.b, row.c) for row in
            plain.select("doc_id", digest("text").alias("a"), likeness("text", "both").alias("b"), likeness("text", "after").alias("c")).collect()}
    assert {row.doc_id: (row.fingerprint, row.near_edited, row.near_next) for row in found} == near
    assert sorted((row.doc_id, row.n_chars, row.edited_sha256) for row in found) == [
        (doc, len(text), hashlib.sha256((text + after).encode()).hexdigest()) for doc, text, after in wanted]


def test_edits_of_no_documents_and_of_one_without_id(documents):
    assert compare_edits(documents([]), lambda text, after: after).count() == 0
    row, = compare_edits(documents([(None, "one text only")]), lambda text, after: after).collect()
    assert row.doc_id is None and row.near_edited == row.near_next == 1
