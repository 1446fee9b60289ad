"""Exact removal of long repeated byte strings with run-length suffix indexes.

A byte is removed when a string of `LENGTH` bytes that covers it also starts
earlier: in a document with a smaller id, or further left in the same one.
Strings are judged on the input and never cross documents.

Each string of `LENGTH` bytes is filed under its anchor, the `GRAM` bytes in it
with the smallest hash, so equal strings have equal anchors. Neighbouring
strings with one anchor form a segment. Equal segments are collapsed to the
earliest by aggregation: all later ones are repeats as a whole. Different
segments under one anchor can still share strings. These are indexed together,
in groups of bounded size: their Burrows-Wheeler transform is kept as runs, with
the earliest start sampled for every block of suffixes that agree in `LENGTH`
bytes, and the segments are streamed through it from right to left.

An anchor in a passage that many documents share has a different segment in each
of them. Where these are too large for one group, every string is hashed by
itself instead, and an aggregation finds the earliest of equal ones.

Grams that are frequent in a sample of the documents become anchors only where
there is no other, so a passage that very many documents share does not gather
all of its surroundings in one group. The choice never changes the result.

Null and short texts are left whole. So are rows whose id occurs more than once;
they still count as earlier text for others. Ids are whole numbers, also as text.
Rows with another id or none are left whole and don't count for others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import Workspace
from ledgerflow.llm.words import Texts, find_runs, hash_spans, mix, text_chunks
from ledgerflow.sources.tables import read_table

LENGTH = 100
GRAM = 16
GROUP_BYTES = 250_000
SAMPLE = 64
HOT_SHARE = 20_000
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BITS = 20
_LATE = np.uint64(1 << 63)


def byte_grams(data: np.ndarray) -> np.ndarray:
    """Hashes of the `GRAM` bytes from each byte on."""
    packed = np.zeros(len(data) + GRAM, np.uint64)
    packed[:len(data)] = data
    for width in (1, 2, 4):
        packed[:-width] |= packed[width:] << np.uint64(8 * width)
    return mix(packed[:-8] * _STEP ^ packed[8:])[:max(len(data) - GRAM + 1, 0)]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    count = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), values.max())
    blocks.ravel()[:len(values)] = values
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def segments(texts: Texts, hot: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, row, first start and number of strings of every segment."""
    if len(texts.data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64))
    grams = byte_grams(texts.data)
    order = grams >> np.uint64(1)
    if len(hot):
        table = np.zeros(1 << _BITS, bool)
        table[hot >> np.uint64(64 - _BITS)] = True
        maybe = np.flatnonzero(table[grams >> np.uint64(64 - _BITS)])
        order[maybe[np.isin(grams[maybe], hot)]] |= _LATE
    order = (order >> np.uint64(32) << np.uint64(32)) | np.arange(len(order), dtype=np.uint64)
    anchors = (window_minima(order, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchors) + 1, np.int64)
    sizes = np.diff(texts.offsets)
    long = np.flatnonzero(sizes >= LENGTH)
    inside[texts.offsets[long]] += 1
    inside[texts.offsets[long] + sizes[long] - LENGTH + 1] -= 1
    starts, ends = find_runs((anchors + 1) * np.cumsum(inside[:-1]), texts.offsets[texts.offsets <= len(anchors)])
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    return grams[anchors[starts]], rows, starts, ends - starts


def segment_table(docs: DataFrame, hot: np.ndarray) -> DataFrame:
    """anchor, content hash, doc_id, start and strings of all segments; `again` if the document has it before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            anchors, rows, starts, strings = segments(texts, hot)
            content = hash_spans(texts.data, starts, starts + strings + LENGTH - 1)
            again = np.ones(len(rows), bool)
            again[np.unique(mix(content ^ mix(anchors + rows.astype(np.uint64))), return_index=True)[1]] = False
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(content.view(np.int64)),
                 part.column("doc_id").take(pa.array(rows)), pa.array(starts - texts.offsets[rows]),
                 pa.array(strings.astype(np.int32)), pa.array(again)],
                ["anchor", "content", "doc_id", "start", "strings", "again"])

    return docs.select("doc_id", "text").mapInArrow(run, "anchor long, content long, doc_id long, start long, strings int, again boolean")


def hot_anchors(docs: DataFrame, sample: int = SAMPLE, share: int = HOT_SHARE) -> np.ndarray:
    """Anchors that hold more than one of `share` segments in a sample; at most `share` of them."""
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample)) == 0)
    counts = segment_table(part, np.zeros(0, np.uint64)).groupBy("anchor").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    rows = counts.where((F.col("count") > 2) & (F.col("count") > total / share)).select("anchor").toArrow()
    return np.sort(rows["anchor"].to_numpy().view(np.uint64))


class RunLengthIndex:
    """Run-length Burrows-Wheeler transform of some strings, given in the order of their starts.

    `heads` are the first suffixes of the runs and `targets` where these move
    when the letter before them is added. `blocks` are the first suffixes of the
    blocks that agree in `length` bytes (7 at least), `earliest` the first start in each.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.sizes = np.array([len(text) + 1 for text in texts])
        ends = np.cumsum(self.sizes) - 1
        letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        letters[ends] = 0
        left = np.repeat(ends, self.sizes) - np.arange(len(letters))
        ranks, open_ = np.zeros(len(letters), np.int64), np.arange(len(letters))
        keys, depth, agree = sum(self._ahead(letters, left, k) << 9 * (6 - k) for k in range(7)), 7, None
        while True:
            # A rank is one more than the number of smaller suffixes. Only suffixes that still share one are sorted.
            sort = np.argsort(keys)
            open_, keys = open_[sort], keys[sort]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            group = np.maximum.accumulate(np.where(np.concatenate([[True], ranks[open_[1:]] != ranks[open_[:-1]]]), np.arange(len(open_)), 0))
            place = np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))
            ranks[open_] = np.maximum(ranks[open_], 1) + place - group
            if depth <= length < 2 * depth:
                agree = (ranks.copy(), self._ahead(ranks, left, length - depth))
            open_ = open_[~(new & np.append(new[1:], True)) & (left[open_] >= depth)]
            if not len(open_):
                break
            ahead = np.where(left[open_] >= depth, ranks[np.minimum(open_ + depth, len(ranks) - 1)], 0)
            keys = ranks[open_] * (len(ranks) + 1) + ahead
            depth *= 2
        order = np.argsort(ranks * len(ranks) + np.arange(len(ranks)))
        before = letters[order - 1]
        first = np.zeros(len(letters), bool)
        first[ends + 1 - self.sizes] = True
        before[first[order]] = 0
        self.heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        runs = np.diff(np.append(self.heads, len(order)))
        by_letter = np.argsort(before[self.heads], kind="stable")
        self.targets = np.empty(len(runs), np.int64)
        self.targets[by_letter] = np.cumsum(runs[by_letter]) - runs[by_letter]
        same = np.ones(len(order) - 1, bool)
        for part in agree or (ranks,):
            same &= part[order[1:]] == part[order[:-1]]
        same &= (left[order[1:]] >= length) & (left[order[:-1]] >= length)
        self.blocks = np.flatnonzero(np.concatenate([[True], ~same]))
        self.earliest = np.minimum.reduceat(order, self.blocks)

    @staticmethod
    def _ahead(ranks: np.ndarray, left: np.ndarray, by: int) -> np.ndarray:
        """The rank `by` places on, 0 beyond the string's end."""
        ahead = np.zeros_like(ranks)
        ahead[:len(ranks) - by] = ranks[by:]
        return np.where(left >= by, ahead, 0)

    def repeats(self) -> np.ndarray:
        """For each place of the joined strings, whether `length` bytes from there also start earlier."""
        found = np.zeros(self.sizes.sum(), bool)
        place, first = np.cumsum(self.sizes) - 1, np.cumsum(self.sizes) - self.sizes
        suffix, done = np.arange(len(place)), 0
        while len(place):
            if done >= self.length:
                block = np.searchsorted(self.blocks, suffix, side="right") - 1
                found[place] = self.earliest[block] < place
            done += 1
            live = place > first
            place, first, suffix = place[live] - 1, first[live], suffix[live]
            run = np.searchsorted(self.heads, suffix, side="right") - 1
            suffix = self.targets[run] + suffix - self.heads[run]
        return found


def _with_parts(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """The documents that have some of the segments, with these as `parts`."""
    parts = segments.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("parts"))
    return docs.join(parts, "doc_id").select("doc_id", "text", "parts")


def _places(part: pa.RecordBatch, texts: Texts) -> tuple[np.ndarray, ...]:
    """Anchor, row, first byte in the joined texts and number of strings of all `parts`, in text order.

    Where an id occurs more than once, parts of one text can lie beyond the end of another; these are left out.
    """
    lists = part.column("parts")
    rows, parts = lists.value_parent_indices().to_numpy(), lists.flatten()
    anchor, start, strings = (parts.field(name).to_numpy() for name in ("anchor", "start", "strings"))
    begin = texts.offsets[rows] + start
    order = np.argsort(begin, kind="stable")
    order = order[(begin + strings + LENGTH - 1 <= texts.offsets[rows + 1])[order]]
    return anchor[order], rows[order], begin[order], strings[order].astype(np.int64)


def indexed_strings(docs: DataFrame, segments: DataFrame, groups: int) -> DataFrame:
    """Ranges (doc_id, start, end) of strings that stand earlier under their anchor, by an index for each group of anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            anchor, rows, begin, strings = _places(part, texts)
            found = [texts.data[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + strings + LENGTH - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), part.column("doc_id").take(pa.array(rows)), pa.array(begin - texts.offsets[rows]),
                 pa.array(found, pa.binary())], ["anchor", "doc_id", "start", "bytes"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        index = RunLengthIndex(table["bytes"].to_pylist(), LENGTH)
        begin, end = find_runs(index.repeats(), np.concatenate([[0], np.cumsum(index.sizes)]))
        first = np.cumsum(index.sizes) - index.sizes
        row = np.searchsorted(first, begin, side="right") - 1
        start = table["start"].to_numpy()[row] + begin - first[row]
        return pa.table({"doc_id": table["doc_id"].take(pa.array(row)), "start": start, "end": start + end - begin + LENGTH - 1})

    return (_with_parts(docs, segments).mapInArrow(cut, "anchor long, doc_id long, start long, bytes binary")
            .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("part"))
            .applyInArrow(compare, "doc_id long, start long, end long"))


def hashed_strings(work: Workspace, docs: DataFrame, segments: DataFrame) -> DataFrame:
    """The same ranges, by the hash of every single string, so that no task needs all segments of an anchor."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, chunk_bytes=1_000_000):
            anchor, rows, begin, strings = _places(part, texts)
            which = np.repeat(np.arange(len(begin)), strings)
            at = begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(strings) - strings, strings)
            content, rows = hash_spans(texts.data, at, at + LENGTH), rows[which]
            again = np.ones(len(at), bool)
            again[np.unique(mix(content ^ mix(rows.astype(np.uint64))), return_index=True)[1]] = False
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[which]), pa.array(content.view(np.int64)), part.column("doc_id").take(pa.array(rows)),
                 pa.array(at - texts.offsets[rows]), pa.array(again)], ["anchor", "content", "doc_id", "start", "again"])

    strings = work.store(_with_parts(docs, segments).mapInArrow(
        split, "anchor long, content long, doc_id long, start long, again boolean"), "strings")
    firsts = (strings.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    later = strings.join(firsts, ["anchor", "content"]).where("again or doc_id != first_doc")
    run = F.col("start") - F.row_number().over(Window.partitionBy("doc_id").orderBy("start"))
    return (later.select("doc_id", "start", run.alias("run")).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")).drop("run"))


def shared_strings(work: Workspace, docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Ranges (doc_id, start, end) of strings shared by different segments under one anchor.

    The few segments under large anchors are stored, so Spark knows their size and
    need not shuffle the texts to join them.
    """
    several = work.store(firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(F.col("strings") + LENGTH).alias("bytes"))
                     .where("n > 1").select("anchor", (F.col("bytes") > GROUP_BYTES).alias("large"), "bytes"), "shared-anchors")
    sizes = {row.large: row.bytes for row in several.groupBy("large").agg(F.sum("bytes").alias("bytes")).collect()}
    segments = firsts.join(several.drop("bytes"), "anchor")
    ranges = indexed_strings(docs, segments.where("not large"), sizes.get(False, 0) // GROUP_BYTES + 1)
    if True not in sizes:
        return ranges
    return ranges.unionByName(hashed_strings(work, docs, work.store(segments.where("large"), "large")))


def whole_id(name: str = "doc_id") -> Column:
    """An id as a whole number, null if it is none."""
    return F.col(name).try_cast("long")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Per document with repeats, `ranges`: byte ranges (start, end) to remove; they may overlap."""
    work = Workspace(docs.sparkSession, "repeats")
    ids = docs.select(whole_id().alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    every = work.store(segment_table(ids, hot_anchors(ids)), "every")
    common = work.store(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    table = work.store(every.join(common, "anchor"), "common")
    work.drop("every", "anchors")
    firsts = work.store(table.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_doc")), "firsts")
    table = work.store(table.join(firsts, ["anchor", "content"])
                       .withColumn("later", F.col("again") | (F.col("doc_id") != F.col("first_doc")))
                       .select("anchor", "doc_id", "start", "strings", "later"), "segments")
    work.drop("common", "firsts")
    shared = work.store(shared_strings(work, ids, table.where("not later").drop("later")), "ranges")
    work.drop("shared-anchors", "large", "strings")
    ranges = table.where("later").select("doc_id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    unclear = ids.groupBy("doc_id").count().where("count > 1")
    return (ranges.unionByName(shared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
            .join(unclear, "doc_id", "left_anti"))


def removed_bytes(texts: Texts, ranges: pa.Array) -> np.ndarray:
    """Marks the bytes of the joined texts that lie in their row's ranges."""
    edges = np.zeros(len(texts.data) + 1, np.int64)
    rows, parts = ranges.value_parent_indices().to_numpy(), ranges.flatten()
    np.add.at(edges, texts.offsets[rows] + parts.field("start").to_numpy(), 1)
    np.add.at(edges, texts.offsets[rows] + parts.field("end").to_numpy(), -1)
    return np.cumsum(edges[:-1]) > 0


def _with_ranges(docs: DataFrame, name: str) -> DataFrame:
    """The documents with the ranges to remove as a last column of that name."""
    found = repeated_ranges(docs.select("doc_id", "text")).select(F.col("doc_id").alias(f"{name}_id"), F.col("ranges").alias(name))
    return docs.join(found, whole_id() == F.col(f"{name}_id"), "left").drop(f"{name}_id")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, removed bytes, removed runs and the digest of what is kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            gone = removed_bytes(texts, part.column("ranges"))
            starts, _ = find_runs(gone, texts.offsets)
            total = np.concatenate([[0], np.cumsum(gone)])[texts.offsets]
            spans = np.diff(np.searchsorted(starts, texts.offsets))
            digests = [hashlib.sha256(texts.data[a:b][~gone[a:b]].tobytes()).hexdigest()
                       for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, (np.diff(texts.offsets), np.diff(total), spans, digests))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_ranges(docs.select("doc_id", "text"), "ranges").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the removed bytes; what is left of a cut character goes too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, chunk_bytes=2_000_000):
            gone = removed_bytes(texts, part.column(ranges))
            kept = [None if null else texts.data[a:b][~gone[a:b]].tobytes().decode(errors="ignore") for null, a, b in
                    zip(part.column("text").is_null().to_pylist(), texts.offsets[:-1], texts.offsets[1:], strict=True)]
            columns = [pa.array(kept, pa.string()) if name == "text" else part.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = docs.columns
    ranges = max(names, key=len) + "_ranges"
    return _with_ranges(docs, ranges).mapInArrow(run, docs.schema)


def repeat_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated strings in all `documents`."""
    return repeat_report(read_table(spark, folder, "documents"))
