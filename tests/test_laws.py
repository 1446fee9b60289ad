"""Properties the training data must keep whatever the input."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from ledgerflow.operators import classify, masks, training
from ledgerflow.plans.publish import PublishSettings, publish_training_datasets
from ledgerflow.sources.tables import read_notes, read_table

START, END = "2017-01-01", "2022-01-01"


def test_later_labels_never_change_earlier_masks(spark, odd_root):
    notes = read_notes(spark, odd_root)
    month = "2020-06"
    relabelled = notes.withColumn(
        "ExactRGSCode",
        F.when(F.substring("syscreated", 1, 7) >= month,
               F.concat(F.lit("X"), (F.col("ID") % 5).cast("string")))
        .otherwise(F.col("ExactRGSCode")))
    before = training.training_set(notes, 12, START, END).where(F.col("year_month") <= month)
    after = training.training_set(relabelled, 12, START, END).where(
        F.col("year_month") <= month)
    kept = spark_rows(before.select("ID", "syscreated", "ActiveRGS"))[1]
    now = spark_rows(after.select("ID", "syscreated", "ActiveRGS"))[1]
    # Every earlier row keeps its mask; relabelling may only add rows of month M
    # (notes that had no usable label before).
    assert not (kept - now)
    assert all(created[:7] == month for _, created, _ in (now - kept))


def test_attaching_masks_keeps_every_row(spark, odd_root):
    settled = classify.settled_from_raw(read_notes(spark, odd_root))
    eligible = classify.labelled_notes(settled)
    mask_table = masks.active_code_masks(eligible, masks.spine_months(settled))
    assert masks.attach_prior_mask(eligible, mask_table).count() == eligible.count()


def test_masks_do_not_depend_on_partitioning(spark, tables_root):
    notes = read_notes(spark, tables_root)

    def masks_of(df):
        settled = classify.settled_from_raw(df)
        return spark_rows(masks.active_code_masks(classify.labelled_notes(settled),
                                                  masks.spine_months(settled)))[1]

    assert masks_of(notes.repartition(7)) == masks_of(notes.coalesce(1))


def test_one_given_bound_leaves_the_default_of_the_other(spark, tables_root, tmp_path):
    settings = PublishSettings(output=f"{tmp_path}/out", log_path=f"{tmp_path}/log", months=12, end="2021-02-01")
    notes = read_table(spark, tables_root, "bank_notes")
    assert publish_training_datasets(spark, notes, settings).training.count() == 0


def test_missing_source_column_fails(spark, tables_root):
    output = tempfile.mkdtemp(prefix="publish-test-")
    settings = PublishSettings(output=output, log_path=os.path.join(output, "log"),
                               start="2020-01-01", end="2021-02-01")
    raw = read_table(spark, tables_root, "bank_notes").drop("InTransit")
    try:
        publish_training_datasets(spark, raw, settings)
    except ValueError as exc:
        assert "InTransit" in str(exc)
    else:
        raise AssertionError("a missing column must fail the job")


def test_ordered_index_is_a_dense_ranking_across_partitions(spark):
    from ledgerflow.operators.features import ordered_index

    df = spark.range(0, 50000).select((F.rand(3) * 1e6).cast("long").alias("k"),
                                      F.col("id")).repartition(9)
    ranked = ordered_index(df, [F.col("k"), F.col("id")], "pos")
    rows = ranked.orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(50000))
    assert all((a["k"], a["id"]) <= (b["k"], b["id"]) for a, b in zip(rows, rows[1:]))
