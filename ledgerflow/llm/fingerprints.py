"""Document fingerprints by winnowing, with Spark's own functions only.

All runs of `GRAM` bytes of a text are hashed. From every window of `WINDOW`
neighbouring hashes the smallest is chosen, the rightmost one of equals. The
chosen hashes and their places are the fingerprint: two texts that share
`GRAM` + `WINDOW` - 1 bytes in a row share at least one chosen hash, and equal
texts have equal fingerprints.

A shorter text has one window, and a text of less than `GRAM` bytes a single
run. A null text counts as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 8
WINDOW = 16
BUCKET_ROWS = 2_000
MOST_BUCKETS = 100_000
_PLACES = 1 << 31


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once although it is read for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _gram_hashes(data: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.octet_length(data) - GRAM + 1, F.lit(1)))
    return F.transform(places, lambda k: F.hash(F.substring(data, k, F.lit(GRAM))) * F.lit(_PLACES) - k)


def _pair_minima(step: int) -> Callable[[Column], Column]:
    """The smaller of each value and the one `step` places on."""
    def minima(values: Column) -> Column:
        later = F.slice(values, step + 1, F.greatest(F.size(values) - step, F.lit(0)))
        return F.zip_with(values, later, lambda a, b: F.least(a, b))

    return minima


def fingerprint(text: str) -> Column:
    """The chosen hashes of a text column, each with its place (bytes from 1) below it in one number.

    Minima of 2, 4, 8 and 16 neighbours follow from each other.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    minima, step = _once(data, _gram_hashes), 1
    while step < WINDOW:
        minima = _once(minima, _pair_minima(step))
        step *= 2
    windows = F.greatest(F.octet_length(data) - GRAM - WINDOW + 2, F.lit(1))
    return F.array_distinct(F.slice(minima, F.lit(1), windows))


def places(prints: str) -> Column:
    """The places of the chosen hashes, in text order."""
    return F.transform(prints, lambda x: F.pmod(-x, F.lit(_PLACES)))


def chosen_hashes(prints: Column) -> Column:
    """The distinct chosen hashes, in text order."""
    return F.array_distinct(F.transform(prints, lambda x: F.shiftright(x, 31).cast("int")))


def digest(hashes: str) -> Column:
    """A short string that is equal for equal fingerprints."""
    return F.sha2(F.array_join(F.col(hashes).cast("array<string>"), ","), 256)


def likeness(one: str, other: str) -> Column:
    """Jaccard similarity of two columns of distinct hashes."""
    common = F.size(F.array_intersect(one, other))
    return common / (F.size(one) + F.size(other) - common)


def _numbers(values: list, kind: str) -> Column:
    """A constant array, however long, as a single literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _bucket(edges: list[int]) -> Column:
    """How many of the sorted edges lie below doc_id, found in two steps of about sqrt(n) comparisons."""
    if not edges:
        return F.lit(0)
    step = math.isqrt(len(edges)) + 1
    below = F.size(F.filter(_numbers(edges[::step], "long"), lambda edge: edge < F.col("doc_id")))
    start = F.greatest(below - 1, F.lit(0)) * step
    return start + F.size(F.filter(F.slice(_numbers(edges, "long"), start + 1, F.lit(step)), lambda edge: edge < F.col("doc_id")))


def with_next(docs: DataFrame, columns: list[str], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add `next_<column>` from the next document in descending doc_id; after the last comes the first.

    Documents are sorted in buckets of neighbouring ids. The first document of each bucket also
    visits the bucket before it, so that every document finds its successor without a global sort.
    Tables of more than `MOST_BUCKETS` buckets get larger ones, which Spark sorts on disk. A null
    id comes last; repeated ids follow each other in any order.
    """
    ids = docs.select("doc_id")
    buckets = min(ids.count() // bucket_rows + 1, MOST_BUCKETS)
    edges = []
    if buckets > 1:
        shares = _numbers([k / buckets for k in range(1, buckets)], "double")
        edges = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 10 * MOST_BUCKETS)).first()[0] or []))
    in_order = Window.orderBy("own")
    tops = (ids.groupBy(_bucket(edges).alias("own")).agg(F.max("doc_id").alias("top"))
            .select("top", F.coalesce(F.lead("own").over(in_order), F.first("own").over(in_order)).alias("visits")))
    bucket = F.struct(_bucket(edges).alias("bucket"), F.lit(0).alias("guest"))
    visit = F.when(F.col("visits").isNotNull(), F.struct(F.col("visits").alias("bucket"), F.lit(1).alias("guest")))
    order = Window.partitionBy("bucket").orderBy("guest", F.col("doc_id").desc())
    return (docs.join(F.broadcast(tops), F.col("doc_id").eqNullSafe(F.col("top")), "left")
            .select(*docs.columns, F.inline(F.array_compact(F.array(bucket, visit))))
            .select("*", *[F.lead(name).over(order).alias(f"next_{name}") for name in columns])
            .where("guest = 0").drop("bucket", "guest"))


def compare_edits(docs: DataFrame, edit: Callable[[Column, Column], Column], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Tell how near each document's fingerprint is to that of its edited text, and to the next document's.

    `edit(text, next_text)` gives the edited text; the next document is the one before it by doc_id.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("print", chosen_hashes(fingerprint("text")))
    docs = with_next(docs, ["text", "print"], bucket_rows).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), edit(F.col("text"), F.col("next_text")).alias("edited"), "print", "next_print")
    docs = docs.withColumn("edited_print", chosen_hashes(fingerprint("edited")))
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), digest("print").alias("fingerprint"),
                       digest("edited_print").alias("edited_fingerprint"), likeness("print", "edited_print").alias("near_edited"),
                       likeness("print", "next_print").alias("near_next"))
