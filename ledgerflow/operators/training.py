"""The training set and the statistics logged about it.

The training set gives every eligible note created in ``[start, end)`` the
mask of its division for the month before the note's month, so a note never
sees labels from its own month or later (by creation date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import notes as fn
from ledgerflow.operators import classify, masks

TRAINING_COLUMNS = ["ID", "Division", "ImportNote", "AmountFC", "ActiveRGS", "ExactRGSCode",
                    "syscreated", "EntryDate", "NoteType", "year_month"]

TRAINING_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Division", T.LongType()),
    T.StructField("ImportNote", T.StringType()),
    T.StructField("AmountFC", T.DoubleType()),
    T.StructField("ActiveRGS", T.StringType()),
    T.StructField("ExactRGSCode", T.StringType()),
    T.StructField("syscreated", T.StringType()),
    T.StructField("EntryDate", T.StringType()),
    T.StructField("NoteType", T.StringType()),
    T.StructField("year_month", T.StringType()),
])

#: Log columns: run date, user, project, metric name and value, all text.
STATS_SCHEMA = T.StructType([
    T.StructField("Timestamp", T.StringType()),
    T.StructField("Username", T.StringType()),
    T.StructField("ProjectName", T.StringType()),
    T.StructField("Variable", T.StringType()),
    T.StructField("Value", T.StringType()),
])

#: Default run identity written to the statistics log.
DEFAULT_USER = "svc-notes-etl"
DEFAULT_PROJECT = "NotesLedger"

#: Length of the default training period in days, ending on this week's Monday.
DEFAULT_PERIOD_DAYS = 390


def default_period(as_of: dt.date | None = None,
                   days: int = DEFAULT_PERIOD_DAYS) -> tuple[str, str]:
    """``(start, end)``: end is the Monday of ``as_of``'s week, start ``days`` earlier."""
    as_of = as_of or dt.date.today()
    end = as_of - dt.timedelta(days=as_of.weekday())
    start = end - dt.timedelta(days=days)
    return start.isoformat(), end.isoformat()


def eligible_notes(notes: DataFrame) -> DataFrame:
    """Eligible rows with every column the training set carries."""
    eda = classify.eda_notes(notes)
    return classify.labelled_notes(eda.where(~F.col("InTransit")))


def training_set(notes: DataFrame, months: int = masks.DEFAULT_MONTHS,
                 start: str | None = None, end: str | None = None,
                 as_of: dt.date | None = None) -> DataFrame:
    """The classifier's training set, one lazy plan from raw notes.

    ``start``/``end`` are ``yyyy-MM-dd`` text compared with ``syscreated`` as
    text; a missing bound takes its value from the default period, which ends this week.
    Masks see the notes of their whole lookback, including those created before ``start``.
    """
    default_start, default_end = default_period(as_of)
    start, end = start or default_start, end or default_end
    first_month, last_month = masks.mask_months_for_period(start, end)
    settled = masks.mask_history(classify.settled_from_raw(notes), first_month, last_month, months)
    spine = masks.spine_months(settled)
    eligible_history = classify.labelled_notes(settled)
    mask_table = masks.active_code_masks(eligible_history, spine, months,
                                         first_month, last_month)
    rows = period_filter(eligible_notes(notes), start, end)
    return render_training(masks.attach_prior_mask(rows, mask_table))


def period_filter(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Keep ``start <= syscreated < end``, compared as text; a missing bound is open."""
    created = F.col("syscreated")
    if start:
        df = df.where(created >= F.lit(start))
    if end:
        df = df.where(created < F.lit(end))
    return df


def render_training(with_mask: DataFrame) -> DataFrame:
    """Project rows with an attached mask array to the training columns."""
    return with_mask.select(
        "ID", "Division", "ImportNote", "AmountFC",
        fn.render_set(F.col("ActiveRGS")).alias("ActiveRGS"),
        "ExactRGSCode", "syscreated", "EntryDate", "NoteType",
        fn.created_month(F.col("syscreated")).alias("year_month"))


def training_statistics(training: DataFrame, run_date: str,
                        user: str = DEFAULT_USER,
                        project: str = DEFAULT_PROJECT) -> DataFrame:
    """Log rows describing a training set: size, rows per month, distinct counts, date range.

    Two aggregations replace six separate actions: one global and one per
    month. Distinct counts treat null as one value. An empty set gives no rows.
    """
    month = fn.created_month(F.col("syscreated"))
    overall = training.agg(
        F.count(F.lit(1)).alias("size"),
        F.count_distinct(F.struct("Division")).alias("divisions"),
        F.count_distinct(F.struct("ExactRGSCode")).alias("codes"),
        F.min("syscreated").alias("first_created"),
        F.max("syscreated").alias("last_created"))
    overall_rows = overall.where(F.col("size") > 0).select(F.inline(F.array(
        _metric("Size of training set", F.col("size")),
        _metric("Number of unique divisions", F.col("divisions")),
        _metric("Number of unique ExactRGSCodes", F.col("codes")),
        _metric("Starting date of data", F.substring("first_created", 1, 10)),
        _metric("End date of data", F.substring("last_created", 1, 10)))))
    monthly = (training.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
               .select(F.concat(F.lit("Number of records in training set for "),
                                F.col("month")).alias("Variable"),
                       F.col("n").cast("string").alias("Value")))
    metrics = overall_rows.unionByName(monthly)
    return metrics.select(F.lit(run_date).alias("Timestamp"), F.lit(user).alias("Username"),
                          F.lit(project).alias("ProjectName"), "Variable", "Value")


def _metric(name: str, value) -> F.Column:
    return F.struct(F.lit(name).alias("Variable"), value.cast("string").alias("Value"))
