"""From raw documents to packed training sequences, one stored stage after the other.

Languages are told and texts without one go; one document of each class of near
duplicates stays; long repeated strings are removed; documents that hold parts
of the benchmark go; the rest is packed into sequences of equal length. Every
stage reads what the stage before it wrote to the shared folder, so a lost
executor costs at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import drop_contaminated
from ledgerflow.llm.jaccard import keep_one_each
from ledgerflow.llm.languages import keep_identified
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.storage import stored
from ledgerflow.llm.tokens import tokenizer_path
from ledgerflow.sources.tables import read_table


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language."""
    return keep_identified(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_each(docs)


def repeat_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes or more that also stand earlier in the corpus."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the documents into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", language_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated strings", repeat_stage),
    ("benchmark decontamination", decontamination_stage),
    ("sequence packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
