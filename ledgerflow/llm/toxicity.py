"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A text is read in windows of `WINDOW` words that overlap by half. Each word is
given by word inputs (how much more often the word occurs in toxic than in
other labelled documents, how common it is) and character inputs (a histogram
of its bytes). Two recurrent layers read the window in both directions, and
attention weighs the words. A document's score is that of its worst window.

The network is trained in NumPy on the driver with a balanced sample of at most
about `PER_LABEL` labelled documents of each class. A label says only that some
window is toxic, so each epoch learns from the window of each document that
scores highest, the first one from the window with the most telling word.

Null texts and texts without words are read as one empty window. Without
labelled documents of both classes every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.samples import fold, labelled_texts
from ledgerflow.llm.words import Texts, Words, as_texts, lower_bytes, map_texts, split_words
from ledgerflow.sources.tables import read_table

WINDOW = 64
HIDDEN = 8
BINS = 32
PER_LABEL = 4_000
STEPS = 400
RARE = 0.02
TOXIC = 0.3
HELD_OUT = (4, 2)


@dataclass
class WordWeights:
    """Known words by hash, and their word inputs."""

    hashes: np.ndarray
    inputs: np.ndarray


def weigh_words(words: Words, labels: np.ndarray) -> WordWeights:
    """Smoothed log odds of each word between toxic and other documents, and how common it is.

    Odds are halved for words in no more than the share `RARE` of the toxic documents.
    """
    pairs = np.unique(np.stack([words.hashes, words.rows.astype(np.uint64)], axis=1), axis=0)
    hashes, kind = np.unique(pairs[:, 0], return_inverse=True)
    toxic = labels[pairs[:, 1].astype(np.int64)] == 1
    bad, good = np.bincount(kind, toxic, len(hashes)), np.bincount(kind, ~toxic, len(hashes))
    odds = np.log((bad + 1) / (1 + (labels == 1).sum())) - np.log((good + 1) / (1 + (labels == 0).sum()))
    kept, toxic_docs = bad + good >= 3, (labels == 1).sum()
    odds *= (bad + good) / (bad + good + 3 + RARE * toxic_docs)
    return WordWeights(hashes[kept], np.stack([odds, np.log1p(bad + good) / 10], axis=1)[kept].astype(np.float32))


def word_inputs(texts: Texts, words: Words, weights: WordWeights) -> tuple[np.ndarray, np.ndarray]:
    """The kind of each word, and the inputs of each kind; the last kind is no word."""
    _, first, kinds = np.unique(words.hashes, return_index=True, return_inverse=True)
    inputs = np.zeros((len(first) + 1, 2 + BINS), np.float32)
    if len(first):
        at = np.minimum(np.searchsorted(weights.hashes, words.hashes[first]), max(len(weights.hashes) - 1, 0))
        if len(weights.hashes):
            inputs[:-1, :2] = np.where((weights.hashes[at] == words.hashes[first])[:, None], weights.inputs[at], 0)
        sizes = words.ends[first] - words.starts[first]
        place = np.repeat(words.starts[first] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cell = np.repeat(np.arange(len(first)), sizes) * BINS + lower_bytes(texts.data[place]) % BINS
        inputs[:-1, 2:] = np.bincount(cell, minlength=len(first) * BINS).reshape(-1, BINS) / sizes[:, None]
    return kinds, inputs


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, one per column (-1 beyond the end), and the row of each window."""
    size, half = np.diff(words.first), WINDOW // 2
    count = np.maximum(-(-(size - half) // half), 1)
    row = np.repeat(np.arange(len(size)), count)
    begin = words.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * half
    at = begin + np.arange(WINDOW)[:, None]
    return np.where(at < words.first[row + 1], at, -1), row


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, attention over their states, and one output."""

    def __init__(self, seed: int = 3, hidden: int = HIDDEN, inputs: int = 2 + BINS):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": rng.normal(0, 0.3, (inputs, 3 * hidden)), f"{side}_bias": np.zeros(3 * hidden),
                             f"{side}_state": rng.normal(0, 0.3, (hidden, 3 * hidden))}
        self.weights |= {"attention": rng.normal(0, 0.3, 2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "out_bias": np.zeros(1)}
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def read(self, side: str, inputs: np.ndarray, kinds: np.ndarray, real: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States after each word; `steps` collects what learning needs."""
        table = inputs @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        mix, size = self.weights[f"{side}_state"], self.weights[f"{side}_state"].shape[0]
        state = np.zeros((kinds.shape[1], size), table.dtype)
        states = np.empty((*kinds.shape, size), table.dtype)
        for t in range(len(kinds)) if side == "ahead" else range(len(kinds) - 1, -1, -1):
            given, carried = table[kinds[t]], state @ mix
            gates = sigmoid(given[:, :2 * size] + carried[:, :2 * size])
            keep, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size:] + reset * carried[:, 2 * size:])
            if steps is not None:
                steps.append((t, state, keep, reset, new, carried[:, 2 * size:]))
            state = np.where(real[t][:, None], new + keep * (state - new), state)
            states[t] = state
        return states

    def score(self, inputs: np.ndarray, kinds: np.ndarray, real: np.ndarray, steps: dict | None = None) -> np.ndarray:
        """One logit for each window; kinds and real have a row for each place and a column for each window."""
        sides = [self.read(side, inputs, kinds, real, None if steps is None else steps.setdefault(side, []))
                 for side in ("ahead", "back")]
        states = np.concatenate(sides, axis=2)
        weight = np.where(real, states @ self.weights["attention"], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if steps is not None:
            steps |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["out_bias"][0]

    def gradients(self, inputs: np.ndarray, kinds: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy."""
        steps: dict = {}
        wrong = (sigmoid(self.score(inputs, kinds, real, steps)) - labels) / len(labels)
        states, weight, pooled = steps["states"], steps["weight"], steps["pooled"]
        found = {"out": wrong @ pooled, "out_bias": wrong.sum(keepdims=True)}
        to_pooled = wrong[:, None] * self.weights["out"]
        to_weight = weight * np.einsum("tnh,nh->tn", states - pooled, to_pooled) * real
        found["attention"] = np.einsum("tn,tnh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.weights["attention"]
        for side, part in zip(("ahead", "back"), np.split(to_states, 2, axis=2), strict=True):
            found |= self._back(side, steps[side], part, inputs, kinds, real)
        return found

    def _back(self, side: str, steps: list, to_states: np.ndarray, inputs: np.ndarray, kinds: np.ndarray,
              real: np.ndarray) -> dict[str, np.ndarray]:
        mix = self.weights[f"{side}_state"]
        to_in, to_bias, to_mix = np.zeros_like(self.weights[f"{side}_in"]), np.zeros(mix.shape[1]), np.zeros_like(mix)
        later = np.zeros_like(to_states[0])
        for t, state, keep, reset, new, carried in reversed(steps):
            now = later + to_states[t]
            live = now * real[t][:, None]
            to_new = live * (1 - keep) * (1 - new ** 2)
            to_keep = live * (state - new) * keep * (1 - keep)
            to_reset = to_new * carried * reset * (1 - reset)
            given = np.concatenate([to_keep, to_reset, to_new], axis=1)
            moved = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
            to_in += inputs[kinds[t]].T @ given
            to_bias += given.sum(axis=0)
            to_mix += state.T @ moved
            later = now * ~real[t][:, None] + live * keep + moved @ mix.T
        return {f"{side}_in": to_in, f"{side}_bias": to_bias, f"{side}_state": to_mix}


@dataclass
class ToxicityModel:
    words: WordWeights
    network: Network | None

    def score_windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Logits and rows of all windows."""
        words = split_words(texts)
        kinds, inputs = word_inputs(texts, words, self.words)
        at, rows = windows(words)
        return self.network.score(inputs, np.append(kinds, len(inputs) - 1)[at], at >= 0), rows

    def score(self, texts: Texts) -> np.ndarray:
        """The worst window's probability of each text."""
        if self.network is None:
            return np.zeros(len(texts))
        logits, rows = self.score_windows(texts)
        worst = np.full(len(texts), -30.0)
        np.maximum.at(worst, rows, logits)
        return sigmoid(worst)


def fit_toxicity(texts: Texts, labels: np.ndarray, steps: int = STEPS, batch: int = 128, rate: float = 0.01) -> ToxicityModel:
    """Train on labelled texts with Adam steps."""
    words = split_words(texts)
    model = ToxicityModel(weigh_words(words, labels), None)
    if len(set(labels.tolist())) < 2:
        return model
    kinds, inputs = word_inputs(texts, words, model.words)
    at, rows = windows(words)
    columns, real = np.append(kinds, len(inputs) - 1)[at], at >= 0
    telling = inputs[columns, 0].max(axis=0)
    network, rng, step = Network(), np.random.default_rng(5), 0
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in network.weights.items()}
    while step < steps:
        order = np.lexsort([telling, rows])
        chosen = rng.permutation(order[np.append(rows[order][1:] != rows[order][:-1], True)])
        for part in np.split(chosen, range(batch, len(chosen), batch)):
            step += 1
            found = network.gradients(inputs, columns[:, part], real[:, part], labels[rows[part]])
            for name, gradient in found.items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                network.weights[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        telling = np.concatenate([network.score(inputs, columns[:, k:k + 5_000], real[:, k:k + 5_000])
                                  for k in range(0, len(rows), 5_000)])
    model.network = network
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, per_label: int = PER_LABEL) -> DataFrame:
    """Fit on the labels (doc_id, toxic) outside `held_out`, a condition on doc_id, and score every document."""
    sample = labelled_texts(docs, labels.where(~held_out), "toxic", per_label).toArrow().sort_by("doc_id").combine_chunks()
    texts = as_texts(sample["text"].combine_chunks())
    model = fit_toxicity(texts, sample["label"].to_numpy().astype(np.int64))
    return map_texts(docs, "score double", lambda texts: [model.score(texts)]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all `documents`, learnt from three quarters of `labels`."""
    folds, out = HELD_OUT
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                           fold("doc_id", folds) == out)
