"""Code lengths against a plain context model, and held-out languages."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import languages
from ledgerflow.llm.languages import code_lengths, fit_languages, keep_identified, predict_languages
from ledgerflow.llm.samples import fold
from ledgerflow.llm.words import as_texts

from llm.conftest import ODD_TEXTS

SAID = {"en": "the king and the queen were in the garden with their three children ",
        "de": "der König und die Königin waren mit ihren drei Kindern im Garten ",
        "fr": "le roi et la reine étaient dans le jardin avec leurs trois enfants "}


def plain_bits(samples, text):
    seen = defaultdict(Counter)
    for sample in samples:
        for k in range(len(sample)):
            for order in range(min(k, 3) + 1):
                seen[sample[k - order:k]][sample[k]] += 1
    bits = 0.0
    for k in range(len(text)):
        for order in range(min(k, 3), -1, -1):
            counts = seen.get(text[k - order:k])
            if counts:
                whole = sum(counts.values()) + len(counts)
                if text[k] in counts:
                    bits -= math.log2(counts[text[k]] / whole)
                    break
                bits -= math.log2(len(counts) / whole)
        else:
            bits += 8
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(k, " ".join(SAID[lang].split()[k % 5:]) * (1 + k % 3), lang)
            for k, lang in enumerate(["en", "de", "fr"] * 30)]
    return spark.createDataFrame([*rows, (1000, "no label here", None), (1001, None, "en")],
                                 "doc_id long, text string, lang string")


def test_code_lengths_are_exact(labelled):
    trees = fit_languages(labelled)
    texts = ["the queen", "Zzz ñ q", "im Garten", "e", "", "\x00\x00\x00\x00\x00", "日本 the"]
    got = code_lengths(as_texts(pa.array(texts)), trees)
    for column, lang in enumerate(trees.languages):
        samples = [row.text.encode().lower() for row in labelled.where(F.col("lang") == lang).dropna().collect()]
        assert np.allclose(got[:, column], [plain_bits(samples, text.encode().lower()) for text in texts], rtol=1e-4)


def test_long_texts_are_scored_in_pieces(labelled, monkeypatch):
    trees = fit_languages(labelled)
    texts = as_texts(pa.array(["the queen " * 700, "", None, "é" * 301, "im Garten", "x"]))
    whole = code_lengths(texts, trees)
    monkeypatch.setattr(languages, "PIECE_BYTES", 101)
    assert np.allclose(code_lengths(texts, trees), whole, rtol=1e-6)


def test_kept_documents_get_their_language(labelled):
    kept = keep_identified(labelled.where("lang is not null").withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))))
    assert kept.columns == labelled.columns
    assert {(row.doc_id, row.lang) for row in kept.collect()} == {(k, ["en", "de", "fr"][k % 3]) for k in range(90)}


def test_held_out_languages(labelled, documents):
    rows = predict_languages(labelled, fold("doc_id", 4) == 2).collect()
    assert all(row.lang_pred == ["en", "de", "fr"][row.doc_id % 3] for row in rows if row.doc_id < 1000)
    assert [(row.lang_pred, row.score) for row in rows if row.doc_id == 1001] == [("und", 0.0)]


def test_texts_without_letters_are_rejected(spark):
    docs = spark.createDataFrame([(k, text, "en", "x") for k, text in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, lang string, score string")
    kept = {row.doc_id for row in keep_identified(docs).collect()}
    assert kept == {k for k, text in enumerate(ODD_TEXTS) if text and any(map(str.isalpha, text))}
    assert keep_identified(docs.limit(0)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {row.lang_pred for row in predict_languages(unlabelled, F.lit(False)).collect()} == {"und"}
    assert {row.doc_id for row in keep_identified(unlabelled).collect()} == kept
