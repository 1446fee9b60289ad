"""The classifier beats a frequency baseline, fails on shuffled labels and respects masks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.functions.notes import parse_set
from ledgerflow.plans import model_jobs
from tables import data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="module")
def split(spark, root):
    return model_jobs._split(spark, root)


def _top3(df, truth="ExactRGSCode"):
    return df.agg(F.avg(F.array_contains("c", F.col(truth)).cast("double"))).first()[0]


def test_classifier_beats_division_frequency_baseline(spark, root, split):
    train = model_jobs._train(split)
    test = model_jobs._test(split)
    freq = train.groupBy("Division", "ExactRGSCode").count()
    w = Window.partitionBy("Division").orderBy(F.desc("count"), "ExactRGSCode")
    per_division = (freq.withColumn("r", F.row_number().over(w)).where("r <= 3")
                    .groupBy("Division").agg(F.sort_array(F.collect_list(F.struct("r", "ExactRGSCode")))
                                             .alias("top")))
    overall = [r[0] for r in train.groupBy("ExactRGSCode").count()
               .orderBy(F.desc("count"), "ExactRGSCode").limit(3).collect()]
    baseline = (test.join(per_division, "Division", "left")
                .withColumn("c", F.slice(F.concat(
                    F.coalesce(F.transform("top", lambda s: s["ExactRGSCode"]),
                               F.array().cast("array<string>")),
                    F.array(*[F.lit(c) for c in overall])), 1, 3)))
    gate = model_jobs.model_accuracy_gate_job(spark, root).first()
    assert gate["top3"] >= _top3(baseline)


def test_shuffled_labels_fail_the_gate(spark, root, split):
    train = model_jobs._train(split)
    test = model_jobs._test(split)
    control = model_jobs.label_shuffle_control_job(spark, root).first()
    top_label = (train.groupBy("ExactRGSCode").count().orderBy(F.desc("count")).first()[0])
    share = test.agg(F.avg((F.col("ExactRGSCode") == top_label).cast("double"))).first()[0]
    assert control["top1"] <= share + 0.05
    assert not control["passed"]


def test_masked_suggestions_stay_within_allowed_codes(spark, root):
    rows = model_jobs.masked_model_suggestions_job(spark, root)
    bad = rows.where((F.col("ActiveRGS") != "[]")
                     & ~F.array_contains(parse_set(F.col("ActiveRGS")), F.col("label")))
    assert bad.count() == 0
    w = Window.partitionBy("ID", "ActiveRGS").orderBy("rank")
    ordered = rows.withColumn("prev", F.lag("score").over(w)).where(
        F.col("prev").isNotNull() & (F.col("score") > F.col("prev")))
    assert ordered.count() == 0


def test_ranking_lists_training_labels_with_probabilities(spark, root, split):
    ranking = model_jobs.train_classifier_job(spark, root)
    labels = {r[0] for r in model_jobs._train(split).select("ExactRGSCode").distinct().collect()}
    rows = ranking.collect()
    assert rows and all(r["label"] in labels and 0.0 <= r["score"] <= 1.0 for r in rows)
    assert max(r["rank"] for r in rows) <= 10
