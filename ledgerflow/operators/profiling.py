"""Data-quality and volume reports over notes and the statistics log.

Every report is one or two aggregations that Spark combines map-side before
shuffling, so a heavy division or month never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import notes as fn
from ledgerflow.operators.classify import EXCLUDED_LABELS, LABEL_EDIT_CUTOFF
from ledgerflow.sources.tables import NOTE_COLUMNS


def counts_by_month(df: DataFrame, column: str) -> DataFrame:
    """Rows per creation month and value of ``column``."""
    return (df.groupBy(fn.created_month(F.col("syscreated")).alias("month"), column)
            .agg(F.count(F.lit(1)).alias("notes")))


def partition_counts(eda: DataFrame) -> DataFrame:
    """Rows of each (transit flag, year, month) partition of the exploration set."""
    return (eda.groupBy("InTransit", "syscreated_year", "syscreated_month")
            .agg(F.count(F.lit(1)).alias("rows")))


def latest_versions(notes: DataFrame) -> DataFrame:
    """One current row per ID: latest label edit (text order, null lowest), then greatest label.

    Rows still tied should be exact copies; when they are not, the remaining
    columns in source order decide (greatest wins, null lowest) so the pick is
    deterministic. The row itself is the sort key, so each value is shuffled once.
    The maximum of a struct combines map-side (sort-based, so it spills), which
    reduces an ID repeated many times to one row per partition before the shuffle.
    """
    order = ["ExactRGSCode_sysmodified", "ExactRGSCode"]
    row = F.struct(*order, *[c for c in NOTE_COLUMNS if c not in ("ID", *order)])
    return notes.groupBy("ID").agg(F.max(row).alias("r")).select("ID", "r.*").select(*NOTE_COLUMNS)


def latest_labels(notes: DataFrame) -> DataFrame:
    """(ID, ExactRGSCode): the label that ``latest_versions`` keeps, from these columns alone."""
    latest = F.max(F.struct("ExactRGSCode_sysmodified", "ExactRGSCode"))
    return notes.groupBy("ID").agg(latest["ExactRGSCode"].alias("ExactRGSCode"))


def duplicate_ids(notes: DataFrame) -> DataFrame:
    """IDs held by more than one row: rows, distinct versions and distinct labels.

    Repeated IDs are found from the IDs alone; only their rows are compared in
    full. Exact copies collapse in a first aggregation on all columns, so the
    count of versions per ID needs no per-ID set.
    """
    repeated = notes.groupBy("ID").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    per_version = (notes.join(repeated, notes["ID"].eqNullSafe(repeated["ID"]), "left_semi").groupBy(*NOTE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return (per_version.groupBy("ID")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("ExactRGSCode").alias("labels")))


def label_funnel(settled: DataFrame, excluded: Sequence[str] = EXCLUDED_LABELS,
                 cutoff: str = LABEL_EDIT_CUTOFF) -> DataFrame:
    """How settled notes of each month split into unlabelled, stale, excluded and eligible."""
    label = F.col("ExactRGSCode")
    edited = F.col("ExactRGSCode_sysmodified")
    unlabelled = label.isNull()
    stale = ~unlabelled & (edited.isNull() | ~(edited > F.lit(cutoff)))
    excluded_c = ~unlabelled & ~stale & label.isin(*excluded)
    eligible = ~unlabelled & ~stale & ~excluded_c
    return (settled.groupBy(fn.created_month(F.col("syscreated")).alias("month"))
            .agg(F.count(F.lit(1)).alias("settled"),
                 F.count_if(unlabelled).alias("unlabelled"),
                 F.count_if(stale).alias("stale"),
                 F.count_if(excluded_c).alias("excluded"),
                 F.count_if(eligible).alias("eligible")))


def late_entries(notes: DataFrame, days: int = 30) -> DataFrame:
    """Notes created more than ``days`` days after their booking date."""
    entry = F.try_to_date(F.col("EntryDate"), "yyyy-MM-dd")
    valid_entry = F.col("EntryDate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & entry.isNotNull()
    lag = F.datediff(F.to_date(fn.created_date_text(F.col("syscreated"))), entry)
    return (notes.where(valid_entry & (lag > days))
            .select("ID", "Division", "EntryDate", "syscreated", lag.alias("lag_days")))


def label_edit_lag(settled: DataFrame) -> DataFrame:
    """Days from creation to the last label edit, per creation month."""
    edited_day = F.try_to_date(F.substring("ExactRGSCode_sysmodified", 1, 10),
                               "yyyy-MM-dd")
    lag = F.datediff(edited_day, F.to_date(fn.created_date_text(F.col("syscreated"))))
    rows = settled.where(F.col("ExactRGSCode").isNotNull()
                         & F.col("ExactRGSCode_sysmodified").isNotNull())
    return (rows.groupBy(fn.created_month(F.col("syscreated")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(lag).alias("avg_lag_days"),
                 F.max(lag).alias("max_lag_days"),
                 F.count_if(lag > 365).alias("edited_after_year")))


def amount_stats_by_code(eligible: DataFrame) -> DataFrame:
    """Count, sum, smallest, largest and mean amount of every label."""
    amount = F.col("AmountFC")
    return (eligible.groupBy("ExactRGSCode")
            .agg(F.count(F.lit(1)).alias("notes"),
                 F.count(amount).alias("amounts"),
                 F.sum(amount).alias("total"),
                 F.min(amount).alias("smallest"),
                 F.max(amount).alias("largest"),
                 F.avg(amount).alias("mean")))


def top_divisions(settled: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` divisions with most settled notes and their share of all settled notes.

    Counting is one aggregation; the top ``k`` is taken per partition and merged
    (a take-ordered plan, no global sort), and the share's denominator is a
    scalar subquery over the same counts, null division included.
    """
    per_division = settled.groupBy("Division").agg(F.count(F.lit(1)).alias("notes"))
    all_notes = per_division.agg(F.sum("notes")).scalar()
    order = [F.col("notes").desc(), F.col("Division").asc()]
    top = per_division.where(F.col("Division").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "Division", "notes", (F.col("notes") / all_notes).alias("share"))


def top_codes_per_division(eligible: DataFrame, k: int = 5) -> DataFrame:
    """Each division's ``k`` most used labels; the window runs over (division, label) counts."""
    uses = (eligible.where(F.col("Division").isNotNull())
            .groupBy("Division", "ExactRGSCode").agg(F.count(F.lit(1)).alias("uses")))
    w = Window.partitionBy("Division").orderBy(F.col("uses").desc(), F.col("ExactRGSCode"))
    return (uses.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("Division", F.col("rank").cast("int").alias("rank"), "ExactRGSCode",
                    "uses"))


def note_text_quality(notes: DataFrame, long_chars: int = 500) -> DataFrame:
    """Missing, empty, padded, long and non-ASCII note texts per creation month."""
    text = F.col("ImportNote")
    padded = ((text != "") & (text.rlike(r"^\s") | text.rlike(r"\s$") | text.rlike(r"\s\s")))
    return (notes.groupBy(fn.created_month(F.col("syscreated")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(text.isNull()).alias("missing"),
                 F.count_if(text == "").alias("empty"),
                 F.count_if(padded).alias("padded"),
                 F.count_if(F.char_length(text) > long_chars).alias("long"),
                 F.count_if(text.rlike(r"[^\x00-\x7F]")).alias("non_ascii")))


def training_size_trend(log: DataFrame) -> DataFrame:
    """Training set size per run date and its change against the previous run date."""
    sizes = (log.where((F.col("Variable") == "Size of training set")
                       & F.col("Value").rlike(r"^[0-9]+$"))
             .groupBy(F.col("Timestamp").alias("run_date"))
             .agg(F.max(F.col("Value").cast("decimal(38,0)")).cast("bigint").alias("size")))
    prev = F.lag("size").over(Window.orderBy("run_date"))
    return (sizes.withColumn("_prev", prev)
            .select("run_date", "size", (F.col("size") - F.col("_prev")).alias("change"),
                    F.try_divide(F.col("size") - F.col("_prev"), F.col("_prev")).alias("change_pct")))


def log_rerun_duplicates(log: DataFrame) -> DataFrame:
    """Log entries stored more than once, with their number of copies."""
    cols = ["Timestamp", "Username", "ProjectName", "Variable", "Value"]
    return (log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def relabel_flows(edits: DataFrame) -> DataFrame:
    """Per old and new label, the notes and edits that changed one into the other.

    First labellings, cleared labels and edits that keep the label are no changes.
    """
    changed = edits.where(F.col("old_label") != F.col("new_label"))
    return changed.groupBy("old_label", "new_label").agg(
        F.count_distinct("ID").alias("notes"), F.count_distinct("edit_id").alias("edits"))
