"""License notices found by diagonal voting.

Every run of three words of a text is joined with the places where the same
three words stand in a table of license notices. Each match votes for a
diagonal: the word's place in the text minus its place in the notice. A notice
that was copied whole gives many votes on one diagonal; inserted or dropped
words move the rest of it to a neighbouring one. Neighbouring diagonals are
merged to spans, and a span counts when enough of the notice is in it.

Short phrases count only as a whole, on one diagonal; they give the base
labels. Longer notices add labels of their own when `MIN_SHARE` of their word
runs are found and the words that tell licenses apart agree: the version number
of the notice must be there, and terms such as "noncommercial" or "lesser" must
be the same. They are looked for in the word runs found and in the `REACH` words
after each, so the words that differ from the notice are seen too.

Runs that stand in no notice are dropped by a small bitmap before the join.
The join compares hashes and then the words themselves. Each row of the input
gives one row, in repeated rows too; null and empty texts have no words and no
labels, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import Texts, as_texts, id_text, lower_bytes, row_grams, split_words, text_chunks
from ledgerflow.sources.tables import read_table

GRAM = 3
MIN_SHARE = 0.7
DRIFT = 3
REACH = 3
BITMAP_BITS = 20

#: Phrases that name a license by themselves.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Opening or typical sentences of common license notices.
NOTICES = [
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation "
              "either version 3 of the license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: Words that tell licenses with similar notices apart, each with a bit for its meaning.
MARKS = {"noncommercial": 1, "commercial": 1, "nc": 1, "sharealike": 2, "alike": 2, "sa": 2,
         "noderivatives": 4, "noderivs": 4, "derivatives": 4, "derivs": 4, "nd": 4, "lesser": 8, "affero": 16,
         "2": 32, "v2": 32, "3": 64, "v3": 64, "4": 128, "v4": 128}
#: The bits that no text may have beyond those of the notice.
TERMS = 31


def _marks(words: list[str]) -> int:
    return int(np.bitwise_or.reduce([MARKS.get(word, 0) for word in words], initial=0))


def _grams(texts: Texts, bitmap: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Row, place in the row, hash, words and marks of every word run that the bitmap lets pass, and the rows' sizes."""
    words, data = split_words(texts), lower_bytes(texts.data)
    hashes, at = row_grams(words, GRAM)
    if bitmap is not None:
        known = bitmap[hashes >> np.uint64(64 - BITMAP_BITS)]
        hashes, at = hashes[known], at[known]
    stops = np.minimum(at + GRAM + REACH, words.first[words.rows[at] + 1])
    near = [[data[words.starts[k]:words.ends[k]].tobytes().decode() for k in range(a, b)]
            for a, b in zip(at.tolist(), stops.tolist(), strict=True)]
    return (words.rows[at], at - words.first[words.rows[at]], hashes.view(np.int64), [" ".join(run[:GRAM]) for run in near],
            np.array([_marks(run) for run in near], np.int32), np.diff(words.first))


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]],
                   notices: list[tuple[str, str]]) -> tuple[DataFrame, np.ndarray]:
    """One row for each word run of each template, and a bitmap of their hashes."""
    templates = [*phrases, *notices]
    rows, places, hashes, text, _, sizes = _grams(as_texts(pa.array([body for _, body in templates])))
    if min(sizes) < GRAM:
        raise ValueError(f"a license phrase needs at least {GRAM} words")
    bitmap = np.zeros(1 << BITMAP_BITS, dtype=bool)
    bitmap[hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)] = True
    table = [(h, words, int(r), int(p), templates[r][0], int(r) < len(phrases), int(sizes[r]) - GRAM + 1,
              _marks(templates[r][1].split()))
             for r, p, h, words in zip(rows.tolist(), places.tolist(), hashes.tolist(), text, strict=True)]
    return spark.createDataFrame(table, "gram long, gram_words string, template int, template_place long, "
                                        "label string, is_phrase boolean, template_grams int, template_marks int"), bitmap


def word_runs(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """One row per document: `n_words` and the word runs that may stand in a template."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            rows, places, hashes, text, marks, sizes = _grams(texts, bitmap)
            runs = pa.StructArray.from_arrays([pa.array(places), pa.array(hashes), pa.array(text, pa.string()), pa.array(marks)],
                                              ["place", "gram", "gram_words", "marks"])
            offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(offsets, runs)],
                ["row", "doc_id", "n_words", "runs"])

    docs = id_text(docs).withColumn("row", F.monotonically_increasing_id())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, doc_id {kind}, n_words long, "
                                "runs array<struct<place: long, gram: long, gram_words: string, marks: int>>")


def license_spans(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per verified span, with its first word and share of the template; at least one row per document."""
    templates, bitmap = template_grams(docs.sparkSession, phrases, notices)
    key = ["row", "doc_id", "n_words"]
    kind = ["template", "label", "is_phrase", "template_grams", "template_marks"]
    votes = (word_runs(docs, bitmap).select(*key, F.explode_outer("runs").alias("run"))
             .select(*key, "run.*").join(F.broadcast(templates), ["gram", "gram_words"], "left"))
    inner = F.when(F.col("template_place") < F.col("template_grams") - 1, F.col("marks"))
    agree = F.coalesce("marks", F.lit(0)).bitwiseAND(F.col("template_marks").bitwiseOR(F.lit(TERMS))) == F.col("template_marks")
    diagonals = (votes.withColumn("diagonal", F.col("place") - F.col("template_place"))
                 .groupBy(*key, *kind, "diagonal")
                 .agg(F.count("template").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"),
                      F.bit_or(inner).alias("marks")))
    order = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    apart = (F.col("is_phrase") | (F.col("first") > F.lag("last").over(order) + GRAM + DRIFT)
             | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > DRIFT))
    return (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("apart").over(order))
            .groupBy(*key, *kind, "span")
            .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.bit_or("marks").alias("marks"))
            .withColumn("share", F.when(F.col("votes") > 0, F.least(F.col("votes") / F.col("template_grams"), F.lit(1.0))))
            .withColumn("found", F.when(F.col("is_phrase"), F.col("share") >= 1.0)
                        .otherwise((F.col("share") >= MIN_SHARE) & agree)))


def license_labels(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                   notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per document: the phrases' places and labels, all labels, and the best share of a template found."""
    base = F.col("found") & F.col("is_phrase")
    labels = [F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label"))))) for which in
              (base, F.col("found"))]
    return (license_spans(docs, phrases, notices).groupBy("row", "doc_id", "n_words")
            .agg(F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"),
                 F.max(F.when(base, F.col("first"))).alias("last_word"), labels[0].alias("base_labels"),
                 labels[1].alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
            .drop("row"))


def license_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all `documents`."""
    return license_labels(read_table(spark, folder, "documents"))
