"""Monthly active-code masks: which ledger codes a division used before a month.

A mask is keyed by (division, month end). It holds the labels of the
division's eligible notes created inside the month's lookback window:
``last_day(first_day - 30 * N days) <= created < first day of next month``.
Masks exist only for spine months, the months holding any settled note.

All months are computed in one plan instead of one job per month:

1. eligible rows are reduced to (division, label, month) with the latest
   creation day seen, so the work after this step no longer grows with the
   number of notes per label;
2. each reduced row is fanned out to the N + 2 months whose window can reach it
   and kept where its latest day is on or after that month's lower bound;
3. months outside the spine are dropped by a semi-join with the spine, which
   has one row per calendar month and is broadcast;
4. (division, month, label) is made distinct with a hash aggregation (combined
   map-side), and the labels are then collected per (division, month): a set
   bounded by the number of distinct ledger codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import notes as fn

#: Default lookback length in months.
DEFAULT_MONTHS = 12

def spine_months(settled: DataFrame) -> DataFrame:
    """Months (``yyyy-MM``) holding any settled note, with their row counts.

    One row per calendar month, so the result stays small at any data size.
    """
    return (settled.groupBy(fn.created_month(F.col("syscreated")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def month_spine(settled: DataFrame) -> DataFrame:
    """The spine months with their row counts, in ascending order."""
    return spine_months(settled).orderBy("month")


def month_bounds(spine: DataFrame, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Lookback lower bound, mask key and exclusive upper bound of every spine month."""
    first = fn.month_first_day(F.col("month"))
    lower, key, upper = fn.month_bounds(first, months)
    return spine.select(
        "month",
        F.date_format(lower, "yyyy-MM-dd").alias("lower"),
        F.date_format(key, "yyyy-MM-dd").alias("mask_key"),
        F.date_format(upper, "yyyy-MM-dd").alias("upper"))


def single_month_bounds(month: str, months: int = DEFAULT_MONTHS) -> tuple[str, str, str]:
    """``(lower, mask_key, upper)`` of one ``yyyy-MM`` month, computed on the driver."""
    year, mon = int(month[:4]), int(month[5:7])
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    back = first - dt.timedelta(days=30 * months)
    back_next = dt.date(back.year + (back.month == 12), back.month % 12 + 1, 1)
    lower = back_next - dt.timedelta(days=1)
    key = nxt - dt.timedelta(days=1)
    return lower.isoformat(), key.isoformat(), nxt.isoformat()


def lookback_rows(eligible: DataFrame, month: str, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Eligible rows inside one month's lookback window (the rows one mask is built from)."""
    lower, _, upper = single_month_bounds(month, months)
    day = fn.created_date_text(F.col("syscreated"))
    return eligible.where((day >= F.lit(lower)) & (day < F.lit(upper)))


def reduce_eligible(eligible: DataFrame) -> DataFrame:
    """(Division, label, month) with the latest creation date seen: the compact mask state.

    The date is kept as a ``DATE`` so the reduction is a hash aggregation with
    fixed-width buffers.

    Rows of the same key can be reduced again after a union, which is how
    incremental runs merge new notes into stored state.
    """
    created = F.col("syscreated")
    return (eligible.where(F.col("Division").isNotNull())
            .groupBy("Division", "ExactRGSCode", fn.created_month(created).alias("month"))
            .agg(F.max(F.to_date(fn.created_date_text(created))).alias("last_day")))


def merge_reduced(reduced: DataFrame) -> DataFrame:
    """Reduce a union of reduced states again."""
    return (reduced.groupBy("Division", "ExactRGSCode", "month")
            .agg(F.max("last_day").alias("last_day")))


def masks_from_reduced(reduced: DataFrame, spine: DataFrame, months: int = DEFAULT_MONTHS,
                       first_month: str | None = None,
                       last_month: str | None = None) -> DataFrame:
    """Masks of every (division, spine month) from the reduced state (steps 2-4 above)."""
    step = F.explode(F.sequence(F.lit(0), F.lit(months + 1))).alias("step")
    candidates = (reduced.select("Division", "ExactRGSCode", "last_day",
                                 fn.month_first_day(F.col("month")).alias("row_first"), step)
                  .select("Division", "ExactRGSCode", "last_day",
                          F.add_months(F.col("row_first"), F.col("step")).alias("first")))
    candidates = candidates.where(F.col("last_day") >= fn.lookback_lower(F.col("first"), months))
    if first_month:
        candidates = candidates.where(F.col("first") >= F.lit(f"{first_month}-01").cast("date"))
    if last_month:
        candidates = candidates.where(F.col("first") <= F.lit(f"{last_month}-01").cast("date"))
    spine_firsts = spine.select(fn.month_first_day(F.col("month")).alias("first")).distinct()
    in_spine = candidates.join(F.broadcast(spine_firsts), "first", "left_semi")
    distinct_codes = in_spine.select("Division", "first", "ExactRGSCode").distinct()
    return (distinct_codes.groupBy("Division", "first")
            .agg(F.sort_array(F.collect_list("ExactRGSCode")).alias("ActiveRGS"))
            .select("Division", "ActiveRGS",
                    F.date_format(F.last_day(F.col("first")), "yyyy-MM-dd").alias("year_month")))


def active_code_masks(eligible: DataFrame, spine: DataFrame, months: int = DEFAULT_MONTHS,
                      first_month: str | None = None,
                      last_month: str | None = None) -> DataFrame:
    """Masks of every (division, spine month), in one plan.

    ``eligible`` needs ``Division``, ``ExactRGSCode`` and ``syscreated``;
    ``spine`` needs ``month``. ``first_month``/``last_month`` (``yyyy-MM``) limit
    which mask months are built; history before them is still read.
    """
    return masks_from_reduced(reduce_eligible(eligible), spine, months, first_month,
                              last_month)


def attach_prior_mask(rows: DataFrame, masks: DataFrame) -> DataFrame:
    """Give each row its division's mask of the previous month (empty when there is none).

    A many-to-one left join on (division, previous month end): rows are never
    lost or multiplied, a null division never matches, and a missing previous
    month gives the empty set rather than an older mask. At scale the masks are
    far smaller than the rows; adaptive execution broadcasts them when their
    measured size allows and splits a hot division's partitions otherwise.
    """
    keyed = rows.withColumn("mask_month", fn.previous_month_end(F.col("syscreated")))
    right = masks.select(F.col("Division").alias("_mask_division"),
                         F.col("year_month").alias("_mask_month"),
                         F.col("ActiveRGS").alias("_mask_set"))
    joined = keyed.join(
        right,
        (keyed["Division"] == right["_mask_division"])
        & (keyed["mask_month"] == right["_mask_month"]),
        "left")
    return (joined.drop("_mask_division", "_mask_month")
            .withColumn("ActiveRGS", fn.fill_empty_set(F.col("_mask_set")))
            .drop("_mask_set"))


def mask_months_for_period(start: str | None, end: str | None) -> tuple[str | None, str | None]:
    """Mask months (``yyyy-MM``) that rows created in ``[start, end)`` can be given."""
    first = last = None
    if start:
        y, m = int(start[:4]), int(start[5:7])
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
        first = f"{y:04d}-{m:02d}"
    if end:
        last = end[:7]
    return first, last


def mask_history(settled: DataFrame, first_month: str, last_month: str,
                 months: int = DEFAULT_MONTHS) -> DataFrame:
    """Settled rows within reach of the masks of these months; the bounds are pushed to the scan."""
    lower = single_month_bounds(first_month, months)[0]
    upper = single_month_bounds(last_month, months)[2]
    created = F.col("syscreated")
    return settled.where((created >= F.lit(lower)) & (created < F.lit(upper)))


def division_code_history(eligible: DataFrame) -> DataFrame:
    """Every code a division ever used, with the first and last month of use."""
    month = fn.created_month(F.col("syscreated"))
    return (eligible.where(F.col("Division").isNotNull())
            .groupBy("Division")
            .agg(F.sort_array(F.collect_set("ExactRGSCode")).alias("codes"),
                 F.min(month).alias("first_month"),
                 F.max(month).alias("last_month"),
                 F.count(F.lit(1)).alias("n_rows")))


def mask_size_by_month(masks: DataFrame) -> DataFrame:
    """Per mask month: masks present, mean and largest number of codes."""
    size = F.size("ActiveRGS")
    return (masks.groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("divisions"),
                 F.avg(size).alias("avg_codes"),
                 F.max(size).cast("bigint").alias("max_codes")))


def mask_stability(masks: DataFrame, spine: DataFrame) -> DataFrame:
    """Share of each mask's codes that its division still uses in the next month.

    Months without settled notes have no masks and give no rows; a division
    without a mask in the next month kept no code.
    """
    following = F.date_format(F.last_day(F.add_months(F.trunc("year_month", "month"), 1)), "yyyy-MM-dd")
    before = masks.select("Division", following.alias("year_month"), F.col("ActiveRGS").alias("_before"))
    keys = spine.select(F.date_format(F.last_day(fn.month_first_day(F.col("month"))), "yyyy-MM-dd").alias("year_month"))
    joined = (before.join(F.broadcast(keys), "year_month", "left_semi")
              .join(masks.select("Division", "year_month", "ActiveRGS"), ["Division", "year_month"], "left"))
    kept = F.size(F.array_intersect("_before", fn.fill_empty_set(F.col("ActiveRGS")))).cast("bigint")
    return (joined.select("Division", "year_month", F.size("_before").cast("bigint").alias("previous_codes"),
                          kept.alias("kept_codes"))
            .withColumn("kept_share", F.col("kept_codes") / F.col("previous_codes")))


def code_churn(masks: DataFrame) -> DataFrame:
    """Codes entering and leaving each division's mask against the previous calendar month.

    A self left join on (division, previous month end); a missing previous mask
    counts as empty.
    """
    prev_key = F.date_format(
        F.date_sub(F.trunc(F.to_date(F.col("year_month")), "month"), 1), "yyyy-MM-dd")
    cur = masks.select("Division", "year_month", "ActiveRGS", prev_key.alias("_prev_key"))
    prev = masks.select(F.col("Division").alias("_p_division"),
                        F.col("year_month").alias("_p_month"),
                        F.col("ActiveRGS").alias("_p_set"))
    joined = cur.join(prev, (cur["Division"] == prev["_p_division"])
                      & (cur["_prev_key"] == prev["_p_month"]), "left")
    before = fn.fill_empty_set(F.col("_p_set"))
    return joined.select(
        "Division", "year_month",
        F.sort_array(F.array_except(F.col("ActiveRGS"), before)).alias("new_codes"),
        F.sort_array(F.array_except(before, F.col("ActiveRGS"))).alias("dropped_codes"))
