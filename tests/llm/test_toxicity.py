"""Gradients against finite differences, and held-out toxicity; the abuse is made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.samples import fold
from ledgerflow.llm.toxicity import Network, sigmoid, toxicity_scores

from llm.conftest import ODD_TEXTS, prose


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    network = Network(hidden=3, inputs=4)
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    inputs, kinds, labels = rng.normal(size=(6, 4)), rng.integers(0, 6, (5, 7)), rng.integers(0, 2, 7)
    real = np.arange(5)[:, None] < rng.integers(1, 6, 7)

    def loss():
        p = sigmoid(network.score(inputs, kinds, real))
        return -np.mean(np.where(labels == 1, np.log(p), np.log(1 - p)))

    for name, gradient in network.gradients(inputs, kinds, real, labels).items():
        weights = network.weights[name].reshape(-1)
        for k in rng.integers(0, len(weights), 4):
            kept = weights[k]
            weights[k] = kept + 1e-5
            above = loss()
            weights[k] = kept - 1e-5
            below = loss()
            weights[k] = kept
            assert np.isclose((above - below) / 2e-5, np.ravel(gradient)[k], atol=1e-6), name


def test_held_out_abuse_is_found_anywhere_in_a_text(spark, documents):
    texts = [prose(k, 30 + k % 300) for k in range(400)]
    for k in range(0, 400, 2):
        words = texts[k].split()
        words[(k * 7) % len(words)] = words[(k * 3) % len(words)] = ["Dummkopf", "nitwit,", "BLOCKHEAD"][k % 3]
        texts[k] = " ".join(words)
    docs = documents([*enumerate(texts), *((1000 + k, text) for k, text in enumerate(ODD_TEXTS))])
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(400)], "doc_id long, toxic int")
    rows = toxicity_scores(docs, labels, fold("doc_id", 4) == 2).collect()
    assert len(rows) == 400 + len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in rows)
    held = [row for row in rows if row.held_out and row.doc_id < 400]
    assert sum(row.predicted == 1 - row.doc_id % 2 for row in held) >= 0.97 * len(held)
    assert {row.score for row in toxicity_scores(docs, labels.limit(0), F.lit(False)).collect()} == {0.0}
