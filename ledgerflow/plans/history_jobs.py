"""Runnable jobs over the history of notes and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import history
from ledgerflow.plans.training_jobs import eligible
from ledgerflow.session import apply_job_settings
from ledgerflow.sources.tables import read_table


def repeat_wording_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """For every eligible note, the code its division last gave to the same wording."""
    return history.previous_codes(eligible(spark, root))


def label_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """When which label of a note was valid."""
    apply_job_settings(spark)
    return history.label_timeline(read_table(spark, root, "label_edits"))


def code_mix_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's codes are from those of the six months before."""
    return history.code_mix_drift(eligible(spark, root))
