"""Model inputs: recent training months, the hold-out split, vocabulary, term counts, embeddings.

Tokens are the note lower-cased, split on runs of white space, empty pieces
dropped; a null note has none. Everything here is built from exploded token
rows and aggregations, so the work is spread over the cluster by token or by
note; the only ordered step, the vocabulary index, is computed with range
partitioning and per-partition offsets instead of one global single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.notes import note_tokens

#: Months of training data the classifier is retrained on.
RECENT_MONTHS = 7
#: Most frequent tokens, which are sent to all tasks instead of being joined by a shuffle.
COMMON_TOKENS = 50_000


def recent_months(training: DataFrame, n: int = RECENT_MONTHS,
                  latest: str | None = None) -> DataFrame:
    """Training rows of the latest ``year_month`` present and the ``n - 1`` calendar months before.

    Without ``latest`` the latest month is a scalar subquery, so this stays one plan.
    """
    last = F.lit(latest) if latest else training.agg(F.max("year_month")).scalar()
    first = F.date_format(F.add_months(F.to_date(F.concat(last, F.lit("-01"))), -(n - 1)),
                          "yyyy-MM")
    return training.where((F.col("year_month") >= first) & (F.col("year_month") <= last))


def first_recent_month(latest: str, n: int = RECENT_MONTHS) -> str:
    """The first of the ``n`` calendar months ending with ``latest`` (``yyyy-MM``)."""
    index = int(latest[:4]) * 12 + int(latest[5:7]) - 1 - (n - 1)
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def holdout_split(recent: DataFrame, latest: str | None = None) -> DataFrame:
    """``split`` is ``test`` for the latest month present and ``train`` for the others."""
    last = F.lit(latest) if latest else recent.agg(F.max("year_month")).scalar()
    return recent.withColumn(
        "split", F.when(F.col("year_month") == last, F.lit("test")).otherwise(F.lit("train")))


def ordered_index(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add a 0-based position of every row in the total order ``order``, without a single-task sort.

    Rows are range-partitioned on the order, numbered within their partition,
    and shifted by the row counts of the partitions before them (one small
    row per partition, broadcast). ``order`` must be a total order. The
    partitioned rows are checkpointed to the shared folder first, so the
    numbering and the counting read the same partition ids even if a task is
    retried or the range boundaries would be sampled again.
    """
    from ledgerflow.session import materialize

    ranged = materialize(df.repartitionByRange(*order)
                         .withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") - 1)
            .drop("_pid", "_local", "_offset"))


def token_counts(notes: DataFrame, text_col: str = "ImportNote") -> DataFrame:
    """Occurrences of every token over all rows (repeats included)."""
    return (notes.select(F.explode(note_tokens(F.col(text_col))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def build_vocabulary(train_rows: DataFrame, max_size: int | None = None) -> DataFrame:
    """Tokens ordered by occurrences descending, then token; ``vocab_index`` from 0.

    With ``max_size`` only the first tokens are kept, taken as a top-k per
    partition and merged.
    """
    counts = token_counts(train_rows)
    order = [F.col("occurrences").desc(), F.col("token").asc()]
    if max_size is not None:
        top = counts.orderBy(*order).limit(max_size)
        index = F.row_number().over(Window.orderBy(*order)) - 1
        return top.select("token", "occurrences", index.cast("int").alias("vocab_index"))
    return ordered_index(counts, order, "vocab_index").select(
        "token", "occurrences", F.col("vocab_index").cast("int").alias("vocab_index"))


def note_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (ID, ImportNote) pairs."""
    return rows.select("ID", "ImportNote").distinct()


def _counted(tokens: str) -> F.Column:
    """The distinct tokens of an array column, each with its number of occurrences."""
    return F.transform(F.array_distinct(tokens), lambda token: F.struct(
        token.alias("token"),
        (F.size(tokens) - F.size(F.array_remove(tokens, token))).cast("bigint").alias("term_count")))


def vectorize_long(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Term counts of every note over the vocabulary, one row per (note, token).

    Tokens are counted within their note, so only distinct ones are joined. The first
    ``COMMON_TOKENS`` of the vocabulary make up most of them and are broadcast, so a
    note's text is only shuffled with its rare tokens.
    """
    split = pairs.where(F.col("ImportNote").isNotNull()).select(
        "ID", "ImportNote", note_tokens(F.col("ImportNote")).alias("_all"))
    tokens = split.select("ID", "ImportNote", F.inline(_counted("_all")))
    known = vocabulary.select("token", "vocab_index")
    common = F.broadcast(known.where(F.col("vocab_index") < COMMON_TOKENS))
    rare = tokens.join(common, "token", "left_anti").join(known.where(F.col("vocab_index") >= COMMON_TOKENS), "token")
    return (tokens.join(common, "token").unionByName(rare)
            .select("ID", "ImportNote", "vocab_index", "term_count"))


def embed(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean token vector of every note over its known token occurrences.

    ``pairs`` holds distinct notes and ``vectors`` is (token, vector); a token is known
    when it equals a stored token exactly and its vector is not null. Tokens are counted
    within their note, and a digest stands for its text, so a distinct token of a note is
    one narrow row. The element-wise mean is MLlib's ``Summarizer``, one JVM aggregation
    without exploding the 64 dimensions.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    notes = (pairs.where(F.col("ImportNote").isNotNull())
             .select("ID", "ImportNote", F.md5("ImportNote").alias("_text"),
                     note_tokens(F.col("ImportNote")).alias("_all")))
    tokens = notes.select(F.col("ID").alias("_id"), F.col("_text").alias("_key"), F.inline(_counted("_all")))
    known = vectors.where(F.col("vector").isNotNull()).select(
        "token", array_to_vector(F.col("vector")).alias("_vec"))
    means = (tokens.join(known, "token").groupBy("_id", "_key")
             .agg(F.sum("term_count").alias("known"),
                  Summarizer.mean(F.col("_vec"), F.col("term_count").cast("double")).alias("_mean"))
             .withColumn("embedding", vector_to_array(F.col("_mean"), "float32")))
    same = F.col("ID").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    return notes.join(means, same, "left").select(
        "ID", "ImportNote", F.size("_all").cast("bigint").alias("total"),
        F.coalesce(F.col("known"), F.lit(0)).alias("known"), "embedding")


def oov_rates(training: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per month: token occurrences, those outside the vocabulary, and their share.

    Occurrences are counted per month and token before the vocabulary is joined.
    """
    tokens = (training.select("year_month", F.explode(note_tokens(F.col("ImportNote"))).alias("token"))
              .groupBy("year_month", "token").agg(F.count(F.lit(1)).alias("n")))
    vocab = vocabulary.select("token", F.lit(True).alias("_known"))
    joined = tokens.join(vocab, "token", "left")
    per_month = (joined.groupBy("year_month")
                 .agg(F.sum("n").alias("tokens"),
                      F.sum(F.when(F.col("_known").isNull(), F.col("n"))).alias("unknown")))
    months = training.select("year_month").distinct()
    result = months.join(per_month, "year_month", "left").select(
        "year_month", F.coalesce("tokens", F.lit(0)).alias("tokens"),
        F.coalesce("unknown", F.lit(0)).alias("unknown"))
    return result.withColumn("oov_rate", F.when(F.col("tokens") > 0,
                                                F.col("unknown") / F.col("tokens")))
