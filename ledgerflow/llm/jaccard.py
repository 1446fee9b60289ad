"""Near-duplicate documents by a Jaccard join on word n-grams.

A document is the set of its runs of five words (a shorter one is a single run
of all its words). Documents with equal sets are collapsed first. MinHash
signatures are cut into bands; the number of bands follows from the similarity
and the wanted recall. Documents that share a band are candidates: they are
linked to the smallest document of the band only, and the connected groups are
compared on their full sets. Large groups are compared in blocks, spread over
tasks, which count links instead of writing pairs, so copies and near copies
by the thousand give few rows.

`n_links` is the number of other documents with a similarity of `THRESHOLD` or
more, and `class_id` the smallest doc_id of all documents connected by such
links. Null texts and texts without words have no links. Rows that repeat an id
count as documents of their own here, and stay or go together when filtering.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.words import Texts, gram_hashes, id_text, mix, row_grams, split_words, text_chunks
from ledgerflow.session import materialize
from ledgerflow.sources.tables import read_table

GRAM = 5
THRESHOLD = 0.8
RECALL = 0.9999
ROWS = 5
BLOCK = 200
CELLS = 4_000_000


def band_count(threshold: float = THRESHOLD, recall: float = RECALL, rows: int = ROWS) -> int:
    """Bands of `rows` MinHash values needed to find pairs at the threshold with the wanted recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def gram_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of all rows, and the rows' offsets."""
    words = split_words(texts)
    grams, at = row_grams(words, GRAM)
    bounds = np.searchsorted(at, words.first)
    sets = []
    for r in range(len(texts)):
        if bounds[r + 1] > bounds[r]:
            sets.append(np.unique(grams[bounds[r]:bounds[r + 1]]))
        else:
            few = words.hashes[words.first[r]:words.first[r + 1]]
            sets.append(gram_hashes(few, len(few)) if len(few) else few)
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _set_keys(grams: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit keys of each set; sets are equal when both keys are."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])[offsets]
            for values in (mix(grams), mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
    return tuple((total[1:] - total[:-1]).view(np.int64) for total in sums)


def signatures(docs: DataFrame, bands: int) -> DataFrame:
    """Per document its set's keys, size and band hashes."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 32, (bands * ROWS, 2), dtype=np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            grams, offsets = gram_sets(texts)
            sizes, keys = np.diff(offsets), _set_keys(grams, offsets)
            full = np.flatnonzero(sizes)
            short = (mix(grams) >> np.uint64(32)).astype(np.uint32)
            hashes = np.zeros((len(texts), bands), np.uint64)
            for k, (factor, shift) in enumerate(factors if len(full) else ()):
                least = np.minimum.reduceat((short ^ shift) * factor, offsets[full])
                hashes[full, k // ROWS] = mix(hashes[full, k // ROWS] + least)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(hashes.view(np.int64).ravel()), bands)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, keys), pa.array(sizes), lists.cast(pa.list_(pa.int64()))],
                ["doc_id", "key1", "key2", "size", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, key1 long, key2 long, size long, bands array<long>")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, root): groups of sets connected by equal bands."""
    banded = sets.select("node", F.posexplode("bands").alias("band", "hash"))
    shared = banded.groupBy("band", "hash").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    edges = banded.join(shared, ["band", "hash"]).select(F.col("node").alias("a"), F.col("least").alias("b"))
    return components(edges)


def _with_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes with the full n-gram sets of their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            grams, offsets = gram_sets(texts)
            keys = _set_keys(grams, offsets)
            same = pa.array((keys[0] == part.column("key1").to_numpy()) & (keys[1] == part.column("key2").to_numpy()))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*map(part.column, ("node", "root", "copies")), lists],
                                             ["node", "root", "copies", "grams"]).filter(same)

    found = docs.join(nodes.withColumnRenamed("doc_id", "node_doc"), F.col("doc_id").eqNullSafe(F.col("node_doc")))
    return (found.select("text", "node", "root", "copies", "key1", "key2")
            .mapInArrow(run, "node long, root long, copies long, grams array<long>"))


def similar(grams: list[np.ndarray], threshold: float) -> np.ndarray:
    """A matrix that tells which sets have a Jaccard similarity of at least the threshold."""
    sizes = np.array([len(x) for x in grams])
    owner = np.repeat(np.arange(len(grams)), sizes)
    _, number, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = counts > 1
    slot = (np.cumsum(shared) - 1)[number]
    owner, slot = owner[shared[number]], slot[shared[number]]
    common = np.zeros((len(grams), len(grams)), np.float64)
    step = max(CELLS // len(grams), 1)
    order = np.argsort(slot, kind="stable")
    owner, slot = owner[order], slot[order]
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(slot, [low, low + step])
        table = np.zeros((len(grams), step), np.float32)
        table[owner[a:b], slot[a:b] - low] = 1
        common += table @ table.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-9


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row connected with it."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots, len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def verified_links(sets: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """(node, links, other): links found in one block, counted by copies, and the smallest node connected by them."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, side, copies = (table[name].to_numpy() for name in ("node", "side", "copies"))
        first = np.concatenate([[True], node[1:] != node[:-1]])
        grams = [row.values.to_numpy() for row, new in zip(table["grams"], first, strict=True) if new]
        node, side, copies = node[first], side[first], copies[first]
        linked = similar(grams, threshold)
        np.fill_diagonal(linked, False)
        if table["low"][0] != table["high"][0]:
            linked &= side[:, None] != side
        some = linked.any(axis=1)
        return pa.table({"node": node[some], "links": (linked @ copies)[some], "other": node[local_roots(linked)][some]})

    size = sets.groupBy("root").agg(F.ceil(F.count("*") / block).alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (sets.join(size, "root").withColumn("side", side)
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("root", "node", "side", "copies", "grams", F.least("side", "with").alias("low"),
                    F.greatest("side", "with").alias("high"))
            .groupBy("root", "low", "high").applyInArrow(compare, "node long, links long, other long"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                    block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, class_id and n_links."""
    docs = id_text(docs)
    signed = materialize(signatures(docs, band_count(threshold, recall)).withColumn("row", F.monotonically_increasing_id()))
    keys = ["key1", "key2"]
    sets = signed.where("size > 0").groupBy(keys).agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min("doc_id").alias("least_id"),
        F.min_by(F.struct("doc_id", "bands"), "row").alias("first"))
    sets = materialize(sets.select(*keys, "node", "copies", "least_id", "first.*"))
    nodes = sets.drop("bands", "least_id").join(candidate_groups(sets), "node")
    links = materialize(verified_links(_with_sets(docs, nodes), threshold, block))
    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (sets.select(*keys, "node", "copies", "least_id").join(counted, "node", "left").join(groups, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = found.groupBy("root").agg(F.min("least_id").alias("class_id"))
    found = found.join(least, "root").select(
        *keys, "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    empty = signed.where("size = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return signed.where("size > 0").select("doc_id", *keys).join(found, keys).drop(*keys).unionByName(empty)


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id in their class."""
    leave = (near_duplicates(docs).groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("class_id")).alias("leave"))
             .where("leave").select("doc_id"))
    return docs.join(leave, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all `documents`."""
    return near_duplicates(read_table(spark, folder, "documents"))
