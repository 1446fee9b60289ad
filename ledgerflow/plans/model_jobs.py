"""Runnable jobs that prepare model inputs, fit the classifier and gate it.

All start from the eligible notes of the default period; the fitting rows are
the recent months before the latest one, and the latest month is held out.
Masks are only built where a job returns or applies them.
The split rows are checkpointed to the shared folder once per job, so fitting
(which reads them several times) neither recomputes the training set nor
carries its lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import backtest, features, model, training
from ledgerflow.plans.training_jobs import (MONTHS, PERIOD_END, PERIOD_START, eligible, mask_table, notes,
                                            training_set_job)
from ledgerflow.session import materialize, new_run_dir, shared_dir
from ledgerflow.sources.tables import read_table

#: Seed of the shuffled-label control.
SHUFFLE_SEED = 7


def _period_rows(spark: SparkSession, root: str, start: str = PERIOD_START) -> DataFrame:
    """The columns that models read of the training set's rows: the eligible notes of the period."""
    return training.period_filter(eligible(spark, root), start, PERIOD_END).select(
        "ID", "Division", "ImportNote", "ExactRGSCode", F.substring("syscreated", 1, 7).alias("year_month"))


def _latest_month(spark: SparkSession, root: str) -> str | None:
    """Latest creation month of the training period's rows."""
    return _period_rows(spark, root).agg(F.max("year_month")).first()[0]


def _recent_start(latest: str) -> str:
    return max(PERIOD_START, features.first_recent_month(latest) + "-01")


def _recent(spark: SparkSession, root: str) -> tuple[DataFrame, str | None]:
    """The recent training rows, built for the recent months only, and the latest month."""
    latest = _latest_month(spark, root)
    if latest is None:
        return training_set_job(spark, root), None
    rows = training.training_set(notes(spark, root), MONTHS, _recent_start(latest), PERIOD_END)
    return features.recent_months(rows, latest=latest), latest


def _recent_split(spark: SparkSession, root: str) -> DataFrame:
    latest = _latest_month(spark, root)
    start = _recent_start(latest) if latest else PERIOD_START
    return features.holdout_split(_period_rows(spark, root, start), latest)


def _split(spark: SparkSession, root: str) -> DataFrame:
    return materialize(_recent_split(spark, root))


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def recent_months_job(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of the last seven calendar months present."""
    return _recent(spark, root)[0]


def holdout_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Recent rows marked train, or test for the latest month."""
    return _recent_split(spark, root).select("ID", "year_month", "split")


def build_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    """Token vocabulary of the fitting rows, most frequent first."""
    return features.build_vocabulary(_train(_split(spark, root)))


def vectorize_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Term counts of each recent note over the vocabulary, long form."""
    split = _split(spark, root)
    vocab = features.build_vocabulary(_train(split))
    return features.vectorize_long(features.note_pairs(split), vocab)


def embed_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean token vector of each recent note."""
    vectors = read_table(spark, root, "token_vectors")
    return features.embed(features.note_pairs(_split(spark, root)), vectors)


def oov_rate_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of note tokens outside the fitting vocabulary, per training month."""
    vocab = features.build_vocabulary(_train(_split(spark, root)))
    return features.oov_rates(_period_rows(spark, root), vocab)


def _fit_and_rank(spark: SparkSession, root: str):
    split = _split(spark, root)
    fitted = model.fit_term_classifier(_train(split))
    ranking = model.score_notes(fitted, features.note_pairs(_test(split)))
    return split, fitted, ranking


def train_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the term-count classifier and rank up to ten labels for each held-out note."""
    return _fit_and_rank(spark, root)[2]


def model_accuracy_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Gate the fresh model on the held-out month; only a passing model becomes the served one."""
    split, fitted, ranking = _fit_and_rank(spark, root)
    gate = materialize(model.accuracy_gate(_test(split), ranking))
    store = model.ModelStore(spark, f"{shared_dir(spark)}/models")
    version = store.save(fitted)
    if gate.first()["passed"]:
        store.promote(version)
    return gate


def masked_model_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    """Best three model labels per held-out note within its active code set."""
    split = materialize(features.holdout_split(*_recent(spark, root)))
    fitted = model.fit_term_classifier(_train(split))
    return model.masked_suggestions(fitted, _test(split), 3)


def suggest_unlabelled_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Best three codes for every settled note without a label, by a stored model within the division's known codes."""
    store = model.ModelStore(spark, new_run_dir(spark, "models"))
    store.promote(store.save(model.fit_term_classifier(_train(_split(spark, root)))))
    return model.suggest_unlabelled(notes(spark, root), mask_table(spark, root), store.load(), 3)


def label_shuffle_control_job(spark: SparkSession, root: str) -> DataFrame:
    """The same model fitted on permuted labels, gated on the real held-out month."""
    split = _split(spark, root)
    shuffled = materialize(model.shuffle_labels(_train(split), SHUFFLE_SEED))
    fitted = model.fit_term_classifier(shuffled)
    ranking = model.score_notes(fitted, features.note_pairs(_test(split)))
    return model.accuracy_gate(_test(split), ranking)


def _embedded(spark: SparkSession, root: str, split: DataFrame) -> DataFrame:
    vectors = read_table(spark, root, "token_vectors")
    return materialize(features.embed(features.note_pairs(split), vectors))


def _rank_embedded(fitted: model.VectorClassifier, split: DataFrame, embeddings: DataFrame) -> DataFrame:
    return model.score_notes(fitted, model.embedding_features(features.note_pairs(_test(split)), embeddings))


def train_embedding_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit logistic regression on averaged token vectors and rank labels of held-out notes."""
    split = _split(spark, root)
    embeddings = _embedded(spark, root, split)
    fitted = model.fit_embedding_classifier(_train(split), embeddings)
    return _rank_embedded(fitted, split, embeddings)


def retrain(store: model.ModelStore, candidates: dict[str, tuple[model.Classifier, DataFrame]]) -> tuple:
    """Save the best candidate and serve it if its gate passed; otherwise the served model stays.

    `candidates` has a fitted model and its one-row accuracy gate under each name.
    Returns (name, gate, saved version, version served before, version served now).
    """
    gates = {name: gate.first() for name, (_, gate) in candidates.items()}
    best = max(gates, key=lambda name: (bool(gates[name]["passed"]), gates[name]["top1"] or 0.0))
    previous = store.served()
    version = store.save(candidates[best][0])
    if gates[best]["passed"]:
        store.promote(version)
    return best, gates[best], version, previous, store.served()


def retraining_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """What the retraining rounds of past months would have served, month by month."""
    rows = materialize(_period_rows(spark, root))
    return backtest.retraining_backtest(rows, model.ModelStore(spark, new_run_dir(spark, "backtest")))


def retraining_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """One retraining round: recent months, features, fit, gate, then keep or roll back.

    A model on term counts and one on averaged token vectors are fitted, and the
    better one is gated. Returns one row describing the round: rows used,
    accuracy, whether the new model passed, and which model is served before and
    after. The model store persists in the shared folder between rounds.
    """
    split, by_terms, ranking = _fit_and_rank(spark, root)
    embeddings = _embedded(spark, root, split)
    by_vectors = model.fit_embedding_classifier(_train(split), embeddings)
    candidates = {"terms": (by_terms, model.accuracy_gate(_test(split), ranking)),
                  "vectors": (by_vectors, model.accuracy_gate(_test(split), _rank_embedded(by_vectors, split, embeddings)))}
    name, gate, version, previous, served = retrain(model.ModelStore(spark, f"{shared_dir(spark)}/models"), candidates)
    counts = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                 F.count_if(F.col("split") == "test").alias("test_rows"),
                                 F.max("year_month").alias("test_month")).first()
    row = (dt.date.today().isoformat(), counts["test_month"], counts["train_rows"],
           counts["test_rows"], name, len(candidates[name][0].labels), gate["top1"], gate["top3"],
           bool(gate["passed"]), version, previous, served)
    schema = ("run_date string, test_month string, train_rows bigint, test_rows bigint, features string, "
              "labels int, top1 double, top3 double, passed boolean, candidate_version string, "
              "previous_version string, served_version string")
    return spark.createDataFrame([row], schema)
