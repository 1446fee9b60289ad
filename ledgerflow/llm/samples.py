"""Bounded samples of labelled documents for fitting classifiers, and folds by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.samples import hash_limit


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo `folds`."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def balanced(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About `per_label` of the rows of each label (all rows of a rarer label), drawn by a hash of the key.

    The same rows are drawn however the input is laid out. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    limits = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, hash_limit(per_label, n))])
    return rows.where(F.xxhash64(key) <= limits[F.col(label)])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """`doc_id`, `text` and `label` of a balanced sample of the labelled documents.

    Only the sample's ids and labels are broadcast, at most about `per_label` rows for each label.
    """
    drawn = balanced(labels.select("doc_id", F.col(label).alias("label")), "label", per_label)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
