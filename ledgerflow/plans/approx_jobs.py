"""Runnable jobs computing sketches, approximate quantiles and the label review sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import approx, classify
from ledgerflow.plans.training_jobs import eligible, notes

#: One in so many of each division's eligible notes is drawn for review, and the draw's seed.
SAMPLE_EVERY = 10
SAMPLE_SEED = 17


def approx_divisions_per_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct divisions per label."""
    return approx.approx_divisions_per_code(eligible(spark, root))


def approx_amount_quantiles_by_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per label."""
    return approx.approx_amount_quantiles(eligible(spark, root))


def approx_heavy_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Labels holding at least 1% of eligible notes."""
    return approx.heavy_codes(eligible(spark, root))


def approx_distinct_tokens_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated vocabulary size per creation month."""
    return approx.approx_distinct_tokens_per_month(classify.usable_notes(notes(spark, root)))


def division_stratified_sample_job(spark: SparkSession, root: str) -> DataFrame:
    """A 10% per-division sample of eligible notes for label review."""
    return approx.stratified_sample(eligible(spark, root).select(*classify.LABELLED_COLUMNS),
                                    SAMPLE_EVERY, SAMPLE_SEED)
