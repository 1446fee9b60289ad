"""Histories by key: the row before or after, as-of lookups and validity periods.

A key may hold any share of the rows. So its history is never sorted as a whole:
it is cut into buckets of time, each sorted by itself, and only one row per bucket
is passed on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, keys: Sequence[str], time: str, bucket: Column, value: Column, name: str,
                   ahead: bool = False) -> DataFrame:
    """Add `name`: a struct with `value` of the key's row before (or after, `ahead`), null if there is none.

    A key must have one row per time, and `bucket` must grow with the time. Rows with a null key are dropped.
    """
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    cut = rows.select("*", bucket.alias("_bucket"), F.struct(value.alias("value")).alias("_value"))
    edges = cut.groupBy(*keys, "_bucket").agg(edge("_value", time).alias("_edge"))
    beyond = edges.select(*keys, "_bucket", step("_edge").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_beyond"))
    near = step("_value").over(Window.partitionBy(*keys, "_bucket").orderBy(time))
    return (cut.select("*", near.alias("_near")).join(beyond, [*keys, "_bucket"])
            .select(*rows.columns, F.coalesce("_near", "_beyond").alias(name)))


def previous_codes(notes: DataFrame) -> DataFrame:
    """For each labelled note, the code its division last gave to a note of the same wording before.

    The wording is the note without case, digits and white space. Of several
    earlier notes created at the same time the smallest code counts.
    """
    wording = F.regexp_replace(F.lower("ImportNote"), r"[0-9\p{IsWhite_Space}]+", "")
    keyed = notes.select("ID", "Division", "syscreated", "ExactRGSCode", F.when(wording != "", F.md5(wording)).alias("_wording"))
    codes = (keyed.where(F.col("Division").isNotNull() & F.col("_wording").isNotNull())
             .groupBy("Division", "_wording", "syscreated").agg(F.min("ExactRGSCode").alias("_code")))
    before = with_neighbour(codes, ["Division", "_wording"], "syscreated", F.substring("syscreated", 1, 7), F.col("_code"), "_before")
    return (keyed.join(before.where("_before is not null").drop("_code"), ["Division", "_wording", "syscreated"], "left")
            .select("ID", "Division", "syscreated", "ExactRGSCode", F.col("_before.value").alias("previous_code")))


def label_timeline(edits: DataFrame) -> DataFrame:
    """Validity periods (ID, label, valid_from, valid_to) of every note's label, from its edits.

    Of several edits of a note at one time the one with the greatest edit_id, then
    the greatest label counts. Edits that keep the label start no period. The last
    period is open (valid_to null), and so is a label that was cleared (label null).
    """
    last = F.max(F.struct("edit_id", "new_label")).alias("_last")
    set_ = edits.groupBy("ID", "edited_at").agg(last).select("ID", F.col("edited_at").alias("valid_from"), F.col("_last.new_label").alias("label"))
    year = F.year("valid_from")
    changed = with_neighbour(set_, ["ID"], "valid_from", year, F.col("label"), "_before").where(
        F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("label"))).drop("_before")
    return with_neighbour(changed, ["ID"], "valid_from", year, F.col("valid_from"), "_after", ahead=True).select(
        "ID", "label", "valid_from", F.col("_after.value").alias("valid_to"))


def labels_at(timeline: DataFrame, moment: Column) -> DataFrame:
    """The label (ID, label) of every note at a moment; notes without one are left out."""
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return timeline.where(valid & F.col("label").isNotNull()).select("ID", "label")


def code_mix_drift(notes: DataFrame, n: int = 7) -> DataFrame:
    """Per month: how far its mix of codes is from that of the `n` - 1 calendar months before.

    The drift is half the summed difference of the codes' shares, from 0 for equal
    mixes to 1 for mixes without a common code, and null without earlier rows.
    After the first count per month and code the work doesn't grow with the notes.
    """
    month = F.substring("syscreated", 1, 7)
    counts = notes.groupBy(month.alias("year_month"), "ExactRGSCode").agg(F.count("*").alias("own"))
    later = F.explode(F.sequence(F.lit(1), F.lit(n - 1))).alias("later")
    base = counts.select("year_month", "ExactRGSCode", "own", later).select(
        F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), F.col("later")), "yyyy-MM").alias("year_month"),
        "ExactRGSCode", F.lit(0).cast("long").alias("own"), F.col("own").alias("base"))
    both = (counts.select("*", F.lit(0).cast("long").alias("base")).unionByName(base)
            .groupBy("year_month", "ExactRGSCode").agg(F.sum("own").alias("own"), F.sum("base").alias("base")))
    whole = Window.partitionBy("year_month")
    shares = both.select("*", F.sum("own").over(whole).alias("rows"), F.sum("base").over(whole).alias("base_rows"))
    gap = F.abs(F.try_divide("own", "rows") - F.try_divide("base", "base_rows"))
    return (shares.where("rows > 0").groupBy("year_month", "rows")
            .agg(F.sum(F.when(F.col("base") == 0, F.col("own")).otherwise(0)).alias("unseen_rows"), (F.sum(gap) / 2).alias("drift")))
