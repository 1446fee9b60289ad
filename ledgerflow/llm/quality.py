"""Text quality by hashed word n-gram logistic regression.

Tokens are words and runs of symbols; a token equal to the one before it is
read as a repeat mark. Single tokens and pairs are hashed to `SLOTS` weights.
A document's features are its counts divided by the root of their number, so a
score is one sparse dot product. The weights are fitted on the driver with
follow-the-regularised-leader updates, one document at a time, on a balanced
sample of at most about `PER_LABEL` labelled documents of each class.

Null and empty texts have no features and get the score of the bias alone.
Without any labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.samples import fold, labelled_texts
from ledgerflow.llm.words import Texts, find_runs, gram_hashes, hash_spans, lower_bytes, map_texts, text_chunks
from ledgerflow.sources.tables import read_table

SLOTS = 1 << 18
PER_LABEL = 5_000
GOOD = 0.3
HELD_OUT = (5, 0)
_KINDS = np.full(256, 2, dtype=np.uint8)
_KINDS[:33] = 0
_KINDS[48:58] = _KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = 1
_REPEAT = np.uint64(1)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and weight slot of every token and token pair, by row."""
    starts, ends = find_runs(_KINDS[texts.data], texts.offsets)
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    tokens = hash_spans(lower_bytes(texts.data), starts, ends)
    same = rows[1:] == rows[:-1]
    tokens[1:][(tokens[1:] == tokens[:-1]) & same] = _REPEAT
    slots = np.concatenate([gram_hashes(tokens, 1), gram_hashes(tokens, 2)[same]])
    rows = np.concatenate([rows, rows[1:][same]])
    order = np.argsort(rows, kind="stable")
    return rows[order], (slots[order] >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int32)


def fit_ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 0.3, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> np.ndarray:
    """Weights for every slot, and the bias at the end."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    weights_at = lambda k: np.where(np.abs(z[k]) <= l1, 0.0, (np.sign(z[k]) * l1 - z[k]) / ((beta + np.sqrt(n[k])) / alpha + l2))
    counted = []
    for slots, label in examples:
        found, counts = np.unique(slots, return_counts=True)
        counted.append((np.append(found, SLOTS), np.append(counts / np.sqrt(max(len(slots), 1)), 1.0), label))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(counted)):
            slots, values, label = counted[k]
            weights = weights_at(slots)
            gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
            step = (np.sqrt(n[slots] + gradient ** 2) - np.sqrt(n[slots])) / alpha
            z[slots] += gradient - step * weights
            n[slots] += gradient ** 2
    return weights_at(np.arange(SLOTS + 1)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> np.ndarray:
    """Fit the weights on labelled documents (`labels`: doc_id, quality)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            rows, slots = features(texts)
            offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.ListArray.from_arrays(offsets, pa.array(slots))],
                ["doc_id", "label", "slots"])

    sample = labelled_texts(docs, labels, "quality", per_label)
    kind = sample.schema["doc_id"].dataType.simpleString()
    table = sample.withColumn("label", F.col("label").cast("int")).mapInArrow(
        run, f"doc_id {kind}, label int, slots array<int>").toArrow().sort_by("doc_id")
    return fit_ftrl([(row.values.to_numpy(), label.as_py()) for row, label in zip(table["slots"], table["label"], strict=True)])


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`doc_id` and `score` from 0 to 1 for every document."""
    def score(texts: Texts) -> list[np.ndarray]:
        rows, slots = features(texts)
        count = np.maximum(np.bincount(rows, minlength=len(texts)), 1)
        margin = np.bincount(rows, weights[slots], minlength=len(texts)) / np.sqrt(count) + weights[-1]
        return [1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))]

    return map_texts(docs, "score double", score)


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, per_label: int = PER_LABEL) -> DataFrame:
    """Fit on the labels outside `held_out`, a condition on doc_id, and score every document."""
    weights = fit_quality(docs, labels.where(~held_out), per_label)
    return score_quality(docs, weights).select("doc_id", held_out.alias("held_out"), "score",
                                               (F.col("score") >= GOOD).cast("int").alias("predicted"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all `documents`, learnt from four fifths of `labels`."""
    folds, out = HELD_OUT
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                          fold("doc_id", folds) == out)
