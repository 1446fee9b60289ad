"""The physical plans stay in the JVM, push work to the scan and avoid all-pairs joins."""

from __future__ import annotations

import tempfile
from ledgerflow.plans import model_jobs, training_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    """The physical plan as text, with scan metadata (filters, schema) in full."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_training_set_plan(spark, tables_root):
    plan = _plan(training_jobs.training_set_job(spark, tables_root))
    assert not any(op in plan for op in FORBIDDEN), plan
    assert "PushedFilters: [IsNotNull(syscreated)" in plan
    assert "GreaterThanOrEqual(syscreated,2020-01-01)" in plan
    assert "AllocateMatchInfoJson" in plan and "AccountBankAccount" not in plan


def test_every_notes_scan_of_the_training_set_is_bounded(spark, tables_root):
    plan = _plan(training_jobs.training_set_job(spark, tables_root))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("GreaterThanOrEqual(syscreated," in line for line in scans)


def test_model_inputs_build_no_masks(spark, tables_root):
    plan = _plan(model_jobs.holdout_split_job(spark, tables_root))
    assert "collect_list" not in plan and "AllocateMatchInfoJson" not in plan


def test_mask_plan_reads_only_needed_columns(spark, tables_root):
    plan = _plan(training_jobs.active_code_masks_job(spark, tables_root))
    assert not any(op in plan for op in FORBIDDEN), plan
    assert "ImportNote" not in plan and "AllocateMatchInfoJson" not in plan


def _jobs():
    import importlib

    for area in ("training", "report", "request", "monitor", "approx", "stream"):
        module = importlib.import_module(f"ledgerflow.plans.{area}_jobs")
        for name in sorted(dir(module)):
            if name.endswith("_job"):
                yield getattr(module, name)
