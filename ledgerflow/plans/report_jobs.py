"""Runnable report jobs over notes and the statistics log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import classify, profiling
from ledgerflow.plans.training_jobs import eligible, notes, settled
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table

#: Report parameters used by the registered jobs.
LATE_ENTRY_DAYS = 30
TOP_DIVISIONS = 20
TOP_CODES = 5


def note_type_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Notes per creation month and note type, transit notes included."""
    return profiling.counts_by_month(classify.eda_notes(notes(spark, root)), "NoteType")


def allocation_status_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Notes per creation month and allocation status, invalid JSON included."""
    usable = classify.usable_notes(notes(spark, root)).select("syscreated",
                                                              "AllocateMatchInfoJson")
    return profiling.counts_by_month(classify.alloc_fn.with_allocation(usable), "status")


def notes_upsert_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the notes into a fresh ID-keyed store and return the stored rows."""
    from ledgerflow.sources.notes_table import NotesTable

    table = NotesTable(spark, new_run_dir(spark, "notes-store"))
    table.merge(notes(spark, root))
    return table.read()


def duplicate_note_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """IDs occurring more than once: rows, distinct versions and distinct labels."""
    return profiling.duplicate_ids(notes(spark, root))


def label_funnel_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Per month, settled notes split into unlabelled, stale, excluded and eligible."""
    return profiling.label_funnel(settled(spark, root))


def late_entry_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Notes created more than 30 days after their booking date."""
    return profiling.late_entries(classify.usable_notes(notes(spark, root)), LATE_ENTRY_DAYS)


def label_edit_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Days between creation and last label edit, per creation month."""
    return profiling.label_edit_lag(settled(spark, root))


def amount_stats_by_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Amount profile of every label over eligible notes."""
    return profiling.amount_stats_by_code(eligible(spark, root))


def top_divisions_by_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 divisions with most settled notes and their share."""
    return profiling.top_divisions(settled(spark, root), TOP_DIVISIONS)


def top_codes_per_division_job(spark: SparkSession, root: str) -> DataFrame:
    """Each division's five most used labels."""
    return profiling.top_codes_per_division(eligible(spark, root), TOP_CODES)


def note_text_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing, empty, padded, long and non-ASCII note texts per month."""
    return profiling.note_text_quality(classify.usable_notes(notes(spark, root)))


def training_size_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Training set size per past run and its change against the run before."""
    return profiling.training_size_trend(read_table(spark, root, "etl_summary_log"))


def log_rerun_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Statistics log entries stored more than once."""
    return profiling.log_rerun_duplicates(read_table(spark, root, "etl_summary_log"))


def relabel_flows_job(spark: SparkSession, root: str) -> DataFrame:
    """How many notes were relabelled from one ledger code to another."""
    return profiling.relabel_flows(read_table(spark, root, "label_edits"))
