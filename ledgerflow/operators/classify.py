"""Classifying raw notes and narrowing them to the rows that train the model.

Raw notes -> (quarantine) -> exploration set -> settled notes -> labelled notes.

* The exploration set keeps every usable note with a cleaned transit flag, its
  note type and the creation year and month it is partitioned by.
* Settled notes are the exploration rows that are not money in transit.
* Labelled (eligible) notes are settled notes with a usable, recently edited
  label that is not the excluded suspense code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import allocation as alloc_fn
from ledgerflow.functions import notes as fn

#: Labels never trained on: the suspense (money in transit) ledger code.
EXCLUDED_LABELS = ("BLimKruSto",)

#: Labels edited at or before this text are too stale to train on (compared as text).
LABEL_EDIT_CUTOFF = "2019"

EDA_COLUMNS = ["ID", "Division", "AmountFC", "ImportNote", "AccountBankAccount",
               "syscreated", "EntryDate", "GLAccountID", "RGSCode", "ExactRGSCode",
               "ExactRGSCode_sysmodified", "InTransit", "NoteType",
               "syscreated_year", "syscreated_month"]

EDA_PARTITIONS = ["InTransit", "syscreated_year", "syscreated_month"]

SETTLED_COLUMNS = ["ID", "Division", "syscreated", "ExactRGSCode",
                   "ExactRGSCode_sysmodified", "NoteType", "syscreated_year",
                   "syscreated_month"]

LABELLED_COLUMNS = ["ID", "Division", "syscreated", "ExactRGSCode",
                    "ExactRGSCode_sysmodified"]


def allocation_sources(notes: DataFrame) -> DataFrame:
    """Class of the source under each allocation key, one row per note."""
    return alloc_fn.with_allocation(notes.select("ID", "AllocateMatchInfoJson")).select(
        "ID", *alloc_fn.ALLOCATION_KEYS.values())


def allocation_status(notes: DataFrame) -> DataFrame:
    """Allocation status of every note, one row per note."""
    return alloc_fn.with_allocation(notes.select("ID", "AllocateMatchInfoJson")).select(
        "ID", "status")


def with_problem(notes: DataFrame) -> DataFrame:
    """Add ``problem``: ``bad_syscreated``, ``bad_json`` or null for a clean row."""
    classified = alloc_fn.with_allocation(notes)
    return classified.withColumn(
        "problem",
        F.when(~fn.valid_created(F.col("syscreated")), F.lit("bad_syscreated"))
        .when(F.col("status") == "invalid", F.lit("bad_json"))).select(
        *notes.columns, "problem")


def quarantined_notes(notes: DataFrame) -> DataFrame:
    """Raw notes that fail validation, with all source columns and the problem.

    The problem passes through a generator, below which Spark does not push the
    filter. It would otherwise parse the allocation JSON once for each use in it.
    """
    problem = F.explode_outer(F.array("problem")).alias("problem")
    return with_problem(notes).select(*notes.columns, problem).where(F.col("problem").isNotNull())


def usable_notes(notes: DataFrame) -> DataFrame:
    """Notes whose creation time can be used; bad allocation JSON stays (typed ``invalid``)."""
    return notes.where(fn.valid_created(F.col("syscreated")))


def note_types(notes: DataFrame) -> DataFrame:
    """Allocation status and note type of every usable note."""
    usable = usable_notes(notes).select(
        "ID", "AllocateMatchInfoJson", "HasGLAccountSuggestions",
        "HasGLAccountSuggestionsCommunity", "syscreated")
    return alloc_fn.with_allocation(usable).select(
        "ID", "status",
        fn.note_type(F.col("status"), F.col("HasGLAccountSuggestions"),
                     F.col("HasGLAccountSuggestionsCommunity"),
                     F.col("syscreated")).alias("NoteType"))


def eda_notes(notes: DataFrame) -> DataFrame:
    """The exploration set: usable notes, cleaned transit flag, note type, year and month."""
    created = F.col("syscreated")
    return alloc_fn.with_allocation(usable_notes(notes)).select(
        "ID", "Division", "AmountFC", "ImportNote", "AccountBankAccount", "syscreated",
        "EntryDate", "GLAccountID", "RGSCode", "ExactRGSCode", "ExactRGSCode_sysmodified",
        fn.null_to_false(F.col("InTransit")).alias("InTransit"),
        fn.note_type(F.col("status"), F.col("HasGLAccountSuggestions"),
                     F.col("HasGLAccountSuggestionsCommunity"), created).alias("NoteType"),
        fn.created_year(created).alias("syscreated_year"),
        fn.created_month_number(created).alias("syscreated_month"))


def settled_notes(eda: DataFrame) -> DataFrame:
    """Exploration rows that are not money in transit."""
    return eda.where(~F.col("InTransit")).select(*SETTLED_COLUMNS)


def settled_from_raw(notes: DataFrame) -> DataFrame:
    """Settled notes straight from raw notes, without a written exploration set.

    Only the columns the mask and training rules read are kept, so the scan
    reads neither note texts nor allocation JSON.
    """
    return usable_notes(notes).where(~fn.null_to_false(F.col("InTransit")))


def labelled_notes(settled: DataFrame, excluded: Sequence[str] = EXCLUDED_LABELS,
                   cutoff: str = LABEL_EDIT_CUTOFF) -> DataFrame:
    """Eligible rows: a label that is present, not excluded, and edited after the cutoff.

    Both comparisons are on exact text: the cutoff ``'2019'`` keeps all of 2019
    because a longer string sorts after its prefix, and a label with other case
    or a trailing space is not the excluded code.
    """
    label = F.col("ExactRGSCode")
    edited = F.col("ExactRGSCode_sysmodified")
    cond = label.isNotNull() & edited.isNotNull() & (edited > F.lit(cutoff))
    if excluded:
        cond = cond & ~label.isin(*excluded)
    return settled.where(cond)
