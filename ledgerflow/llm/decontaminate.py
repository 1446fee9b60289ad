"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of 13 words of a benchmark item is a test string; a shorter item is
one test string as a whole. The search looks at the last two words of a window
of the text: a shift table tells how far the window can move before any test
string could end there, so most words are never compared. Where the shift is
zero, the bucket of test strings with the same last words is compared word by
word, and then byte by byte.

The benchmark is read in blocks of bounded size. Each block but the last is
searched in a job of its own, which stores its hits by the digest of the text;
the last search adds them to its own. So only one block's tables are in memory
at a time, however large the benchmark is.

Null and empty texts have no words and are never contaminated. Repeated items
count once for each distinct item id; items without an id or without words are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import Texts, Words, as_texts, id_text, lower_bytes, mix, split_words, text_chunks
from ledgerflow.sources.tables import read_table

WINDOW = 13
MOST_CLEAN = 20
BLOCK_BYTES = 16_000_000
SEGMENT = 256
TABLE_BITS = 20
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Patterns:
    """Test strings of `size` words each, ordered by the hash of their last words."""

    size: int
    shifts: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray
    texts: list[bytes]
    items: list[list[str]]


def _blocks(hashes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hash of the last two words (the only word of a one-word window) ending at each index."""
    return mix(hashes[ends - 1] * _STEP + hashes[ends]) if size > 1 else hashes[ends]


def compile_patterns(items: list[tuple[str, str]], window: int = WINDOW) -> list[Patterns]:
    """Search tables for the items' test strings, one for each length of test string."""
    texts = as_texts(pa.array([text for _, text in items], pa.large_string()))
    words, data = split_words(texts), lower_bytes(texts.data)
    found: dict[int, dict[bytes, tuple[int, set[str]]]] = {}
    for row, (item, _) in enumerate(items):
        first, last = words.first[row], words.first[row + 1]
        size = min(window, last - first)
        for at in range(first, last - size + 1 if size else first):
            text = _window_text(data, words, at, size)
            found.setdefault(int(size), {}).setdefault(text, (at, set()))[1].add(item)
    return [_tables(words.hashes, size, strings) for size, strings in sorted(found.items())]


def _window_text(data: np.ndarray, words: Words, at: int, size: int) -> bytes:
    return b" ".join(data[words.starts[k]:words.ends[k]].tobytes() for k in range(at, at + size))


def _tables(hashes: np.ndarray, size: int, strings: dict[bytes, tuple[int, set[str]]]) -> Patterns:
    starts = np.array([at for at, _ in strings.values()])
    width = min(2, size)
    shifts = np.full(1 << TABLE_BITS, size - width + 1, dtype=np.int64)
    for end in range(width - 1, size):
        slots = _blocks(hashes, starts + end, size) >> np.uint64(64 - TABLE_BITS)
        shifts[slots] = size - 1 - end
    suffixes = _blocks(hashes, starts + size - 1, size)
    order = np.argsort(suffixes, kind="stable")
    texts, owners = list(strings), [sorted(items) for _, items in strings.values()]
    return Patterns(size, shifts, suffixes[order], hashes[starts[order][:, None] + np.arange(size)],
                    [texts[k] for k in order], [owners[k] for k in order])


def find_patterns(texts: Texts, words: Words, patterns: Patterns) -> Iterator[tuple[int, int]]:
    """(first word, test string) of every occurrence."""
    size, data = patterns.size, None
    for ends in _zero_shifts(words, patterns):
        suffix = _blocks(words.hashes, ends, size)
        low = np.searchsorted(patterns.suffixes, suffix)
        count = np.searchsorted(patterns.suffixes, suffix, side="right") - low
        starts = np.repeat(ends - size + 1, count)
        which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        for k in range(size):
            same = words.hashes[starts + k] == patterns.words[which, k]
            starts, which = starts[same], which[same]
        if len(starts) and data is None:
            data = lower_bytes(texts.data)
        for at, pattern in zip(starts.tolist(), which.tolist(), strict=True):
            if _window_text(data, words, at, size) == patterns.texts[pattern]:
                yield at, pattern


def _zero_shifts(words: Words, patterns: Patterns) -> Iterator[np.ndarray]:
    """Last words of windows that can't be skipped; many stretches of text are walked side by side."""
    size = patterns.size
    windows = np.maximum(np.diff(words.first) - size + 1, 0)
    pieces = -(-windows // SEGMENT)
    row = np.repeat(np.arange(len(windows)), pieces)
    begin = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
    at = words.first[row] + begin + size - 1
    stop = at + np.minimum(windows[row] - begin, SEGMENT)
    while len(at):
        shift = patterns.shifts[_blocks(words.hashes, at, size) >> np.uint64(64 - TABLE_BITS)]
        if len(ends := at[shift == 0]):
            yield ends
        at = at + np.maximum(shift, 1)
        live = at < stop
        at, stop = at[live], stop[live]


def scan(texts: Texts, tables: list[Patterns]) -> tuple[np.ndarray, list[list[int]], list[list[str]]]:
    """Per row: its number of words, its words inside occurrences, and the items that occur."""
    words = split_words(texts)
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: dict[int, set[str]] = {}
    for patterns in tables:
        for at, pattern in find_patterns(texts, words, patterns):
            edges[at] += 1
            edges[at + patterns.size] -= 1
            items.setdefault(int(words.rows[at]), set()).update(patterns.items[pattern])
    hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    bounds = np.searchsorted(hit, words.first)
    positions = [(hit[bounds[r]:bounds[r + 1]] - words.first[r]).tolist() if r in items else []
                 for r in range(len(texts))]
    return np.diff(words.first), positions, [sorted(items.get(r, ())) for r in range(len(texts))]


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in lists of about `block_bytes`, each collected when it is asked for."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    for k in range(count):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k)
        yield [(row.item, row.text) for row in part.collect()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with `hit_words` (word numbers), `hit_items` and `hit_total` (number of words)."""
    def search(tables: list[Patterns]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in text_chunks(batches):
                total, words, items = scan(texts, tables)
                words = [sorted({*a, *b}) for a, b in zip(words, part.column("hit_words").to_pylist(), strict=True)]
                items = [sorted({*a, *b}) for a, b in zip(items, part.column("hit_items").to_pylist(), strict=True)]
                kept = [part.column(name) for name in part.schema.names[:-3]]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(words, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string())),
                     pa.array(total)], part.schema.names)
        return run

    def searched(rows: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
        return rows.mapInArrow(search(compile_patterns(items)), rows.schema)

    none = {"hit_words": F.array().cast("array<long>"), "hit_items": F.array().cast("array<string>"),
            "hit_total": F.lit(0).cast("long")}
    docs = docs.drop(*none)
    blocks = benchmark_blocks(benchmark, block_bytes=block_bytes)
    items, found = next(blocks), []
    for following in blocks:
        hits = searched(docs.select("text").withColumns(none), items).where(F.size("hit_words") > 0)
        found.append(stored(hits.select(F.sha2("text", 256).alias("digest"), "hit_words", "hit_items")
                            .dropDuplicates(["digest"]), "hits"))
        items = following
    if not found:
        return searched(docs.withColumns(none), items)
    hits = reduce(DataFrame.unionByName, found).groupBy("digest").agg(
        *[F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in ("hit_words", "hit_items")])
    joined = docs.alias("docs").join(hits.alias("hits"), F.sha2("docs.text", 256) == F.col("hits.digest"), "left")
    return searched(joined.select("docs.*", *[F.coalesce(F.col(f"hits.{name}"), none[name]).alias(name)
                                              for name in ("hit_words", "hit_items")], none["hit_total"].alias("hit_total")), items)


def contaminated(most_clean: int = MOST_CLEAN) -> Column:
    """True where one word of every `most_clean`, and one at least, lies inside occurrences."""
    hits = F.size("hit_words")
    return (hits > 0) & (hits * most_clean >= F.col("hit_total"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found with a digest of their ids, and the verdict."""
    hits = benchmark_hits(id_text(docs), benchmark)
    return hits.select("doc_id", F.col("hit_total").alias("n_words"), F.size("hit_words").cast("long").alias("n_hit"),
                       F.size("hit_items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
                       contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    names = [name if name == "text" else f"column_{k}" for k, name in enumerate(docs.columns)]
    return benchmark_hits(docs.toDF(*names), benchmark).where(~contaminated()).select(names).toDF(*docs.columns)


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of all `documents` with the `benchmark` items."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
