"""Runnable jobs for classifying notes and building masks and the training set.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. Jobs that publish data write under a fresh folder below the
session's shared folder (``spark.checkpoint.dir``) and return what they read
back, so the returned rows are the stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import classify, masks, training
from ledgerflow.session import apply_job_settings, new_run_dir
from ledgerflow.sources import store
from ledgerflow.sources.tables import read_notes

#: Lookback length, training period and run identity the jobs use by default.
MONTHS = 12
PERIOD_START = "2020-01-01"
PERIOD_END = "2021-02-01"
LOOKBACK_MONTH = "2021-01"


def notes(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return read_notes(spark, root)


def settled(spark: SparkSession, root: str) -> DataFrame:
    return classify.settled_from_raw(notes(spark, root))


def eligible(spark: SparkSession, root: str) -> DataFrame:
    return classify.labelled_notes(settled(spark, root))


def mask_table(spark: SparkSession, root: str, months: int = MONTHS) -> DataFrame:
    settled_rows = settled(spark, root)
    return masks.active_code_masks(classify.labelled_notes(settled_rows),
                                   masks.spine_months(settled_rows), months)


def allocation_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Class of the source under each allocation key of every note."""
    return classify.allocation_sources(notes(spark, root))


def allocation_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Manual, automatic, manual after an earlier allocation, unknown or invalid, per note."""
    return classify.allocation_status(notes(spark, root))


def note_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Target, NonTarget or Unknown per usable note, with its allocation status."""
    return classify.note_types(notes(spark, root))


def quarantined_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Write rejected raw rows to a quarantine folder and list them with their problem."""
    path = new_run_dir(spark, "quarantine")
    store.write_quarantine(classify.quarantined_notes(notes(spark, root)), path)
    return store.read_quarantine(spark, path).select("ID", "problem")


def eda_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the exploration set, partitioned by transit flag, year and month, and read it back."""
    path = new_run_dir(spark, "eda")
    store.write_eda(classify.eda_notes(notes(spark, root)), path)
    return store.read_eda(spark, path)


def settled_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the exploration set and read back only its non-transit partition."""
    path = new_run_dir(spark, "eda")
    store.write_eda(classify.eda_notes(notes(spark, root)), path)
    return store.scan_settled(spark, path).select(*classify.SETTLED_COLUMNS)


def labelled_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Eligible notes: settled, labelled after the edit cutoff, not the suspense code."""
    return eligible(spark, root).select(*classify.LABELLED_COLUMNS)


def month_spine_job(spark: SparkSession, root: str) -> DataFrame:
    """Months holding any settled note, with row counts, ascending."""
    return masks.month_spine(settled(spark, root))


def month_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Lookback bounds and mask key of every spine month."""
    return masks.month_bounds(masks.spine_months(settled(spark, root)), MONTHS)


def lookback_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Eligible notes inside one month's lookback window."""
    rows = masks.lookback_rows(eligible(spark, root), LOOKBACK_MONTH, MONTHS)
    return rows.select("ID", "Division", "syscreated", "ExactRGSCode")


def active_code_masks_job(spark: SparkSession, root: str) -> DataFrame:
    """Each division's set of codes used in every spine month's lookback."""
    return mask_table(spark, root)


def attach_prior_mask_job(spark: SparkSession, root: str) -> DataFrame:
    """Every eligible note with its division's previous-month mask, as an array."""
    rows = eligible(spark, root).select("ID", "Division", "syscreated")
    return masks.attach_prior_mask(rows, mask_table(spark, root)).select(
        "ID", "Division", "syscreated", "mask_month", "ActiveRGS")


def training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's training set for the default lookback and period."""
    return training.training_set(notes(spark, root), MONTHS, PERIOD_START, PERIOD_END)


def training_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the training set's summary rows, dated today, to a statistics log and read it back.

    The metrics use no mask, so they come from the eligible notes of the period.
    """
    import datetime as dt

    path = new_run_dir(spark, "statistics")
    rows = training.period_filter(eligible(spark, root), PERIOD_START, PERIOD_END)
    stats = training.training_statistics(rows, dt.date.today().isoformat())
    return store.read_stats(spark, path) if store.append_stats(stats, path) else stats


def mask_snapshot_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Store masks as monthly snapshots and read all of them back as one table."""
    path = new_run_dir(spark, "masks")
    store.write_masks(mask_table(spark, root), path)
    return store.read_masks(spark, path)


def eda_partition_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition of the written exploration set."""
    from ledgerflow.operators.profiling import partition_counts

    path = new_run_dir(spark, "eda")
    store.write_eda(classify.eda_notes(notes(spark, root)), path)
    return partition_counts(store.read_eda(spark, path))


def division_code_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every code each division has used, with first and last month of use."""
    return masks.division_code_history(eligible(spark, root))


def mask_size_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Per spine month: number of masks, mean and largest mask size."""
    return masks.mask_size_by_month(mask_table(spark, root))


def code_churn_job(spark: SparkSession, root: str) -> DataFrame:
    """Codes entering and leaving each division's mask month over month."""
    return masks.code_churn(mask_table(spark, root))


def mask_stability_job(spark: SparkSession, root: str) -> DataFrame:
    """Per division and month, the share of the previous month's mask codes that are still in use."""
    return masks.mask_stability(mask_table(spark, root), masks.spine_months(settled(spark, root)))


def mask_label_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per training month: how often the label is in the mask and how often the mask is empty."""
    rows = training.period_filter(
        eligible(spark, root).select("ID", "Division", "syscreated", "ExactRGSCode"),
        PERIOD_START, PERIOD_END)
    first_month, last_month = masks.mask_months_for_period(PERIOD_START, PERIOD_END)
    settled_rows = masks.mask_history(settled(spark, root), first_month, last_month, MONTHS)
    mask_rows = masks.active_code_masks(classify.labelled_notes(settled_rows),
                                        masks.spine_months(settled_rows), MONTHS,
                                        first_month, last_month)
    with_mask = masks.attach_prior_mask(rows, mask_rows)
    in_mask = F.array_contains(F.col("ActiveRGS"), F.col("ExactRGSCode"))
    return (with_mask.groupBy(F.substring("syscreated", 1, 7).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(in_mask).alias("label_in_mask"),
                 F.count_if(F.size("ActiveRGS") == 0).alias("empty_mask"))
            .withColumn("share_in_mask", F.col("label_in_mask") / F.col("rows")))


def publish_training_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the publish job into a fresh output folder and return the stored training set."""
    from ledgerflow.plans.publish import PublishSettings, publish_training_datasets
    from ledgerflow.sources.tables import read_table

    output = new_run_dir(spark, "publish")
    settings = PublishSettings(output=output, log_path=f"{output}/etl_summary_log",
                               months=MONTHS, start=PERIOD_START, end=PERIOD_END)
    apply_job_settings(spark)
    return publish_training_datasets(spark, read_table(spark, root, "bank_notes"),
                                     settings).training
