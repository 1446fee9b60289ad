"""Scoring notes with the weights of their tokens."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerflow.operators.terms import TermClassifier


def test_scoring_copies_few_weights_at_once():
    pick = np.random.default_rng(3)
    tokens, labels = [f"t{k:03}" for k in range(500)], [str(k) for k in range(400)]
    weights = pick.normal(size=(501, 400)).astype(np.float32)
    notes = [[tokens[k] for k in pick.integers(0, 500, size)] for size in pick.integers(0, 40, 2_000)]
    model = TermClassifier(pa.array(tokens), labels, weights)
    tracemalloc.start()
    scores = model.scores(pa.array(notes))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000
    sums = np.array([weights[[int(t[1:]) for t in note]].sum(axis=0) + weights[-1] for note in notes])
    wanted = np.exp(sums) / np.exp(sums).sum(axis=1, keepdims=True)
    assert np.allclose(scores, wanted, atol=1e-4)
