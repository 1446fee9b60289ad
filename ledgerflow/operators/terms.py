"""Multinomial logistic regression from a note's tokens to its ledger code.

The classifier is fitted from a bounded number of labelled notes, which fit in
one process: `PASSES` passes in small batches, with steps that shrink for each
token as its errors add up (AdaGrad). Its weights are one row of numbers per token,
so a batch only touches the rows of the tokens it holds. Scoring is spread over the cluster:
the weights are broadcast, and a note's scores are the softmax of its tokens' rows.

A note without known tokens is scored by the labels' base rates. Equal texts have
equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.notes import note_tokens

PASSES = 10
BATCH = 512
STEP = 2.0
SEED = 7
#: Notes scored at once; each has one number per label.
SCORED = 2_048
#: Notes whose tokens' weight rows are copied at once, to add them up.
SUMMED = 128


def _sums(weights: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the weight rows of each note's tokens; note k has tokens[offsets[k]:offsets[k + 1]]."""
    sums = np.zeros((len(offsets) - 1, weights.shape[1]), np.float32)
    some = np.flatnonzero(np.diff(offsets))
    for start in range(0, len(some), SUMMED):
        part = some[start:start + SUMMED]
        first, last = offsets[part[0]], offsets[part[-1] + 1]
        sums[part] = np.add.reduceat(weights[tokens[first:last]], offsets[part] - first, axis=0)
    return sums


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def _known(column: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `values` of the known entries of each list, and the lists' offsets."""
    found = pc.index_in(column.flatten(), value_set=values).to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    known = ~np.isnan(found)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return found[known].astype(np.int64), np.concatenate([[0], np.cumsum(known)])[offsets]


@dataclass
class TermClassifier:
    """Weights by token and label; the last row of weights holds the labels' base rates."""

    tokens: pa.Array
    labels: list[str]
    weights: np.ndarray

    def scores(self, notes: pa.Array) -> np.ndarray:
        """The probability of each label for notes given as lists of tokens."""
        return _softmax(_sums(self.weights, *_known(notes, self.tokens)) + self.weights[-1])

    def rank(self, rows: DataFrame, k: int, allowed: Column | None = None) -> DataFrame:
        """Add `_top`: the row's `k` best labels with scores, best first, ties by label.

        With `allowed` (an array of codes; null or empty allows all) only those take part.
        """
        model, own = rows.sparkSession.sparkContext.broadcast(self), rows.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, known = pa.array(model.value.labels, pa.string()), len(model.value.labels)
            for batch in batches:
                for start in range(0, batch.num_rows, SCORED):
                    part = batch.slice(start, SCORED)
                    scores = model.value.scores(part.column("_tokens"))
                    codes, offsets = _known(part.column("_allowed"), names)
                    free = pc.list_value_length(part.column("_allowed")).fill_null(0).to_numpy(zero_copy_only=False) == 0
                    open_ = np.repeat(free[:, None], known, axis=1)
                    open_[np.repeat(np.arange(len(open_)), np.diff(offsets)), codes] = True
                    best = np.argsort(np.where(open_, -scores, 1), axis=1, kind="stable")[:, :k]
                    row = np.arange(len(best))[:, None]
                    keep = open_[row, best]
                    found = pa.StructArray.from_arrays(
                        [names.take(pa.array(best[keep])), pa.array(scores[row, best][keep].astype(float))], ["label", "score"])
                    top = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(keep.sum(axis=1))]), pa.int32()), found)
                    yield pa.RecordBatch.from_arrays([*map(part.column, own), top], [*own, "_top"])

        codes = F.lit(None) if allowed is None else allowed
        schema = rows.select("*", F.lit(None).cast("array<struct<label: string, score: double>>").alias("_top")).schema
        return rows.select("*", note_tokens(F.col("ImportNote")).alias("_tokens"),
                           codes.cast("array<string>").alias("_allowed")).mapInArrow(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per token, with its weights in label order; the row without a token has the base rates."""
        rows = pa.table({"token": pa.concat_arrays([self.tokens, pa.nulls(1, pa.string())]),
                         "weights": pa.FixedSizeListArray.from_arrays(pa.array(self.weights.ravel()), len(self.labels)).cast(
                             pa.list_(pa.float32()))})
        spark.createDataFrame(rows).write.parquet(f"{path}/weights")
        spark.createDataFrame(pa.table({"label": pa.array(self.labels, pa.string())})).coalesce(1).write.parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermClassifier:
        labels = sorted(row.label for row in spark.read.parquet(f"{path}/labels").collect())
        rows = spark.read.parquet(f"{path}/weights").toArrow().sort_by([("token", "ascending")]).combine_chunks()
        weights = rows["weights"].combine_chunks().flatten().to_numpy().reshape(len(rows), len(labels))
        return cls(rows["token"].combine_chunks().slice(0, len(rows) - 1), labels, weights)


def fit_terms(notes: DataFrame, passes: int = PASSES) -> TermClassifier:
    """Fit on the labelled notes (ImportNote, ExactRGSCode); their number must be bounded."""
    key = F.xxhash64("ImportNote", "ExactRGSCode").alias("key")
    table = notes.select(note_tokens(F.col("ImportNote")).alias("tokens"), "ExactRGSCode", key).toArrow().sort_by("key")
    lists, codes = table["tokens"].combine_chunks(), table["ExactRGSCode"].combine_chunks()
    vocabulary, labels = (pc.array_sort_indices(values) for values in (lists.flatten().unique(), codes.unique()))
    vocabulary, labels = lists.flatten().unique().take(vocabulary), codes.unique().take(labels)
    tokens, offsets = _known(lists, vocabulary)
    truth = pc.index_in(codes, value_set=labels).to_numpy()
    weights = np.zeros((len(vocabulary) + 1, len(labels)), np.float32)
    if len(labels):
        weights[-1] = np.log(np.bincount(truth, minlength=len(labels)) / len(truth))
    squares, order = np.ones((len(weights), 1), np.float32), np.random.default_rng(SEED)
    for _ in range(passes):
        rows = order.permutation(len(truth))
        for batch in np.split(rows, range(BATCH, len(rows), BATCH)):
            sizes = offsets[batch + 1] - offsets[batch]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            at = np.repeat(offsets[batch] - ends[:-1], sizes) + np.arange(ends[-1])
            own = tokens[at]
            errors = _softmax(_sums(weights, own, ends) + weights[-1])
            errors[np.arange(len(batch)), truth[batch]] -= 1
            sort = np.argsort(own, kind="stable")
            present, first = np.unique(own[sort], return_index=True)
            if not len(present):
                continue
            change = np.add.reduceat(errors[np.repeat(np.arange(len(batch)), sizes)[sort]], first, axis=0)
            squares[present] += (change ** 2).sum(axis=1, keepdims=True)
            weights[present] -= STEP * change / np.sqrt(squares[present])
    return TermClassifier(vocabulary, labels.to_pylist(), weights)
