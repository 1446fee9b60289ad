"""Groups of spelling variants: words of a corpus that differ by one letter.

Words are the longest runs of letters (`LETTER`), with A-Z in lower case. Those
with `MIN_LETTERS` letters and `MIN_COUNT` occurrences or more form the vocabulary.
Two words are near if one inserted, deleted or replaced letter turns one into the
other. The form of a word is its most frequent near word, if that is at least
`TIMES` as frequent; following forms to the last leads to the word's root.

All deletions and replacements of every word are generated as hashes and looked
up in Bloom filters of the vocabulary, one for each word length, in which a word
sets a few bits of a single 64-bit block. Only edits that pass are spelled out
and joined with the vocabulary, which removes the false ones. An insertion is a
deletion seen from the other word, and of two replacements that undo each other
one is enough.

The filters are broadcast and take at most `FILTER_BLOCKS` * 8 bytes. Beyond
that vocabulary they let more false edits pass to the join; results stay the same.

Null and empty texts have no words. Repeated rows count as often as they occur.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import mix
from ledgerflow.sources.tables import read_table

LETTER = "[A-Za-zÀ-ÿ]"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
MIN_LETTERS = 5
MIN_COUNT = 3
TIMES = 2
BITS_PER_WORD = 32
FILTER_BLOCKS = 1 << 22
#: Words of this length or more share the last filter.
LONGEST = 64
PROBES = 1_000_000
#: A word has some hundred edits, so a small file of words is much work.
WORDS_PER_TASK = 20_000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame) -> DataFrame:
    """The vocabulary (word, n) of all texts."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(f"{LETTER}{{{MIN_LETTERS},}}+"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return (counts.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


class Letters:
    """The letters of some words of one length, and the hashes of the words and of their edits.

    The hash of a word is the sum of its letters times powers of a number, so
    that of an edit follows from it without going through the word again.
    """

    def __init__(self, words: list[str]):
        size = len(words[0])
        self.codes = np.array(words, f"<U{size}").view("<u4").reshape(len(words), size).astype(np.uint64)
        self.powers = np.cumprod(np.full(size, _FACTOR, np.uint64)) * _INVERSE
        self.parts = self.codes * self.powers
        self.hashes = self.parts.sum(axis=1, dtype=np.uint64)

    def deletions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, words and places of deleted letters. Of a run of equal letters only the last is deleted."""
        before = np.cumsum(self.parts, axis=1, dtype=np.uint64)
        hashes = before - self.parts + (self.hashes[:, None] - before) * _INVERSE
        last = np.ones(self.codes.shape, bool)
        last[:, :-1] = self.codes[:, 1:] != self.codes[:, :-1]
        word, place = np.nonzero(last)
        return hashes[word, place], word, place

    def replacements(self, letter: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, words and places of letters replaced with a greater one."""
        word, place = np.nonzero(self.codes < letter)
        return self.hashes[word] + (letter - self.codes[word, place]) * self.powers[place], word, place


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, out of a power of two, and the four bits that it sets there."""
    hashes = mix(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return (hashes >> np.uint64(24) & np.uint64(blocks - 1)).astype(np.int64), bits


def _by_length(words: pa.Array) -> Iterator[tuple[list[str], Letters]]:
    """The words in groups of one length, each with at most about `PROBES` letters times alphabet."""
    texts = np.array(words.to_pylist(), object)
    sizes = np.array(list(map(len, texts)), np.int64)
    for size in np.unique(sizes):
        own = texts[sizes == size]
        step = max(PROBES // int(size), 1)
        for start in range(0, len(own), step):
            part = own[start:start + step].tolist()
            yield part, Letters(part)


def _shard(size: int) -> int:
    return min(size, LONGEST)


class LengthFilters:
    """Bloom filters of the vocabulary, one for each word length."""

    def __init__(self, sizes: dict[int, int]):
        """Room for the given number of words of each length."""
        share = min(1.0, FILTER_BLOCKS * 64 / max(BITS_PER_WORD * sum(sizes.values()) * 2, 1))
        self.blocks = {size: 1 << max(int(n * BITS_PER_WORD * share / 64).bit_length(), 0) for size, n in sizes.items()}
        self.filters = {size: np.zeros(blocks, np.uint64) for size, blocks in self.blocks.items()}

    def found(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the hashes that may belong to words of the given length."""
        if _shard(size) not in self.blocks:
            return np.zeros(0, np.int64)
        block, bits = _block_and_bits(hashes, self.blocks[_shard(size)])
        return np.flatnonzero(self.filters[_shard(size)][block] & bits == bits)


def fill_filters(words: DataFrame) -> LengthFilters:
    """Set the bits of all words. Blocks are combined by aggregation, so the driver gets each one once."""
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("size")
    filters = LengthFilters({row.size: row.n for row in words.groupBy(length).agg(F.count("*").alias("n")).collect()})
    room = filters.blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, letters in _by_length(batch.column("word")):
                size = _shard(len(part[0]))
                block, bits = _block_and_bits(letters.hashes, room[size])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), size, np.int32)), pa.array(block), pa.array(bits.view(np.int64))], ["size", "block", "bits"])

    table = (words.select("word").mapInArrow(run, "size int, block long, bits long")
             .groupBy("size", "block").agg(F.expr("bit_or(bits)").alias("bits")).toArrow())
    size, block, bits = (table[name].to_numpy() for name in table.column_names)
    for shard, own in filters.filters.items():
        own[block[size == shard]] = bits[size == shard].view(np.uint64)
    return filters


def near_pairs(words: DataFrame) -> DataFrame:
    """Both directions (word, near, near_n) of every pair of near words of the vocabulary (word, n)."""
    filters = words.sparkSession.sparkContext.broadcast(fill_filters(words))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, letters in _by_length(batch.column("word")):
                size = len(part[0])
                for letter in (None, *ALPHABET):
                    hashes, word, place = letters.deletions() if letter is None else letters.replacements(letter)
                    at = filters.value.found(hashes, size - (letter is None))
                    new = "" if letter is None else chr(letter)
                    own = [part[k] for k in word[at]]
                    edits = [text[:k] + new + text[k + 1:] for text, k in zip(own, place[at].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(edits, pa.string())], ["word", "edit"])

    tasks = words.count() // WORDS_PER_TASK + 1
    edits = words.select("word").repartition(tasks, "word").mapInArrow(probe, "word string, edit string")
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit").join(words, "word")
    both = F.array(F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
                   F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add `root` to (word, form): where the forms lead. Each round doubles the way that is covered.

    Forms are at least `TIMES` as frequent as their words, so ways are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"),
                                                                  F.col("ahead").isNotNull().alias("moved")), "roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return forms.join(roots, "word")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the vocabulary with its form, root, count, number of near words and the form's count."""
    words = stored(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.less") >= TIMES * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "forms")
    roots = with_roots(found.where("form is not null").select("word", "form")).select("word", "root")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in all `documents`."""
    return spelling_variants(read_table(spark, folder, "documents"))
