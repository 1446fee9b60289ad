"""Cheap statistics over eligible notes: sketches, approximate quantiles and a review sample.

* Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a fixed
  few kilobytes per group, mergeable across partitions and runs, and exact
  while a group holds few distinct values (the sketch keeps them as a list).
* Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` with a rank
  error far below the 1% the reports need.
* Heavy codes need exact-enough counts per code; the number of codes is small,
  so one map-side-combined count per code is both exact and cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.notes import created_month, note_tokens
from ledgerflow.operators.features import ordered_index

#: log2 of the HLL sketch size: about 0.8% relative standard error.
HLL_LG_K = 14
#: Rank accuracy of the approximate percentiles (rank error about n / accuracy).
PERCENTILE_ACCURACY = 10_000


def approx_divisions_per_code(eligible: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct divisions using each label."""
    return (eligible.where(F.col("Division").isNotNull())
            .groupBy("ExactRGSCode")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("Division", lg_k)).alias("divisions")))


def approx_amount_quantiles(eligible: DataFrame,
                            accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile amount per label, with the exact row count."""
    q = F.percentile_approx("AmountFC", [0.5, 0.9, 0.99], accuracy)
    return (eligible.where(F.col("AmountFC").isNotNull())
            .groupBy("ExactRGSCode")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("ExactRGSCode", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_codes(eligible: DataFrame, share: float = 0.01) -> DataFrame:
    """Labels making up at least ``share`` of all eligible notes, with their counts."""
    per_code = eligible.groupBy("ExactRGSCode").agg(F.count(F.lit(1)).alias("uses"))
    total = per_code.agg(F.sum("uses")).scalar()
    return per_code.where(F.col("uses") >= total * F.lit(share))


def approx_distinct_tokens_per_month(notes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct note tokens per creation month (0 when none)."""
    tokens = notes.select(created_month(F.col("syscreated")).alias("month"),
                          F.explode_outer(note_tokens(F.col("ImportNote"))).alias("token"))
    return (tokens.groupBy("month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)).alias("tokens")))


def stratified_sample(rows: DataFrame, every: int = 10, seed: int = 17) -> DataFrame:
    """Every tenth row of each division, and at least one, in an order drawn by a hash of the row.

    The same rows and seed give the same sample, however the rows are stored.
    Rows are numbered across range partitions, so a large division is spread
    over many tasks. Rows without a division are left out.
    """
    order = ["Division", F.xxhash64(F.lit(seed), *rows.columns), *rows.columns]
    placed = ordered_index(rows.where(F.col("Division").isNotNull()), [F.col(c) if isinstance(c, str) else c for c in order], "_place")
    firsts = placed.groupBy("Division").agg(F.min("_place").alias("_first"))
    return (placed.join(firsts, "Division").where((F.col("_place") - F.col("_first")) % every == 0)
            .select(*rows.columns))
