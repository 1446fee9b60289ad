"""Language identification by prediction by partial matching.

For every language, a tree of byte contexts up to `ORDER` bytes long holds the
counts of the bytes that followed. A byte that was seen after the longest known
context costs the bits of its share there; a new byte costs an escape and is
looked up after the next shorter context, down to equal shares of all bytes.
The statistics are frozen after fitting, so the code length of a text is an
exact sum over its bytes. The language with the shortest code wins.

The trees are fitted on a bounded sample of about `PER_LANGUAGE` labelled
documents of each language. ASCII letters are lower-cased first. A null text
and a text without any letter get `und` with score 0; so does every text when
there are no labelled documents. Ties go to the first language in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.lookup import GramIndex
from ledgerflow.llm.samples import balanced, fold
from ledgerflow.llm.words import Texts, keep_texts, lower_bytes, map_texts, text_chunks
from ledgerflow.sources.tables import read_table

ORDER = 3
PER_LANGUAGE = 1_000
UNKNOWN = "und"
PIECE_BYTES = 500_000
HELD_OUT = (4, 2)


@dataclass
class LanguageTrees:
    """For each gram length: the grams seen, and per language the bits of the last byte after the others.

    `escapes[n]` has the bits of leaving each context of n bytes, 0 where a language never saw it.
    """

    languages: list[str]
    grams: list[GramIndex]
    bits: list[np.ndarray]
    escapes: list[np.ndarray]

    def cost(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Bits, per language, of the last byte of each gram of `length` bytes."""
        if not length:
            return np.full((len(codes), len(self.languages)), 8.0, np.float32)
        grams = codes & np.uint32((1 << 8 * length) - 1)
        found = self.grams[length].find(grams)
        cost = self.bits[length][found]
        if len(new := np.flatnonzero(found < 0)):
            cost[new] = self.escape(grams[new] >> np.uint32(8), length - 1) + self.cost(grams[new], length - 1)
        return cost

    def escape(self, contexts: np.ndarray, length: int) -> np.ndarray:
        """Bits, per language, of leaving each context."""
        if not length:
            return self.escapes[0]
        found = self.grams[length].find(contexts)
        return np.where((found >= 0)[:, None], self.escapes[length][found], np.float32(0))


def grow_trees(languages: list[str], counts: list[np.ndarray]) -> LanguageTrees:
    """Trees from rows of (gram, language number, count), one array for each gram length from 1."""
    width = len(languages)
    trees = LanguageTrees(languages, [GramIndex(np.zeros(0, np.uint32))], [np.zeros((1, width), np.float32)], [])
    for length, rows in enumerate(counts, 1):
        grams, which = np.unique(rows[:, 0], return_inverse=True)
        seen = np.zeros((len(grams) + 1, width))
        seen[which, rows[:, 1]] = rows[:, 2]
        grams = grams.astype(np.uint32)
        parent = trees.grams[length - 1].find(grams >> np.uint32(8)) if length > 1 else np.zeros(len(grams), np.int64)
        size = len(trees.bits[length - 1]) if length > 1 else 1
        total, kinds = np.zeros((size, width)), np.zeros((size, width))
        np.add.at(total, parent, seen[:-1])
        np.add.at(kinds, parent, seen[:-1] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            trees.escapes.append(np.where(total > 0, np.log2((total + kinds) / kinds), 0).astype(np.float32))
            direct = np.log2((total + kinds)[parent] / seen[:-1])
        lower = trees.escapes[-1][parent] + trees.cost(grams, length - 1)
        bits = np.zeros((len(grams) + 1, width), np.float32)
        bits[:-1] = np.where(seen[:-1] > 0, direct, lower)
        trees.grams.append(GramIndex(grams))
        trees.bits.append(bits)
    return trees


def _codes(data: np.ndarray) -> np.ndarray:
    """For each byte, the last four bytes as one number, the latest lowest."""
    data = lower_bytes(data).astype(np.uint32)
    codes = data.copy()
    for k in range(1, ORDER + 1):
        codes[k:] |= data[:-k] << np.uint32(8 * k)
    return codes


def _depth(texts: Texts) -> np.ndarray:
    """For each byte, the length of the longest gram that ends there and lies within its text."""
    depth = np.full(len(texts.data), ORDER + 1, np.int8)
    for k in range(ORDER, 0, -1):
        at = texts.offsets[:-1] + k - 1
        depth[at[at < texts.offsets[1:]]] = k
    return depth


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageTrees:
    """Count the grams of a sample of `docs` (doc_id, text, lang) and build the trees."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            codes, depth = _codes(texts.data), _depth(texts)
            langs = np.repeat(part.column("lang_number").to_numpy(), np.diff(texts.offsets)).astype(np.uint64)
            for length in range(1, ORDER + 2):
                long = depth >= length
                grams = (codes[long] & np.uint32((1 << 8 * length) - 1)).astype(np.uint64)
                keys, counts = np.unique(langs[long] << np.uint64(32) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), length, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                    ["length", "key", "n"])

    sample = balanced(docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull()), "lang", per_language)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return grow_trees([], [])
    numbers = F.create_map(*[F.lit(x) for k, name in enumerate(languages) for x in (name, k)])
    table = (sample.select("text", numbers[F.col("lang")].alias("lang_number"))
             .mapInArrow(count, "length int, key long, n long").groupBy("length", "key").agg(F.sum("n").alias("n")).toArrow())
    length, key, n = (table[name].to_numpy() for name in table.column_names)
    return grow_trees(languages, [np.stack([key & 0xFFFFFFFF, key >> 32, n], axis=1)[length == k]
                                  for k in range(1, ORDER + 2)])


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    small = lower_bytes(texts.data)
    letters = np.concatenate([[0], np.cumsum((small >= 97) & (small <= 122))])[texts.offsets]
    found = np.diff(letters) > 0
    for row in np.flatnonzero(~found & (np.diff(texts.offsets) > 0)):
        found[row] = any(map(str.isalpha, texts.row(row).decode()))
    return found


def code_lengths(texts: Texts, trees: LanguageTrees) -> np.ndarray:
    """Bits of every text, per language, added up over pieces of bounded size, however long a text is."""
    bits = np.zeros((len(texts), len(trees.languages)))
    for start in range(0, len(texts.data), PIECE_BYTES):
        stop, back = min(start + PIECE_BYTES, len(texts.data)), min(start, ORDER)
        codes = _codes(texts.data[start - back:stop])[back:]
        first, last = np.searchsorted(texts.offsets, [start, stop - 1], side="right") - 1
        rows = np.repeat(np.arange(last - first + 1), np.diff(np.clip(texts.offsets[first:last + 2], start, stop)))
        place = np.arange(start, stop) - texts.offsets[first:last + 1][rows]
        cost = trees.cost(codes, ORDER + 1)
        for length in range(1, ORDER + 1):
            at = np.flatnonzero(place == length - 1)
            cost[at] = trees.cost(codes[at], length)
        bits[first:last + 1] += np.stack([np.bincount(rows, column, last - first + 1) for column in cost.T], axis=1)
    return bits


def identify(texts: Texts, trees: LanguageTrees) -> tuple[np.ndarray, np.ndarray]:
    """The language of every text and its share of the probability of all languages."""
    known = has_letter(texts) if trees.languages else np.zeros(len(texts), bool)
    if not known.any():
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    bits = code_lengths(texts, trees)
    best = bits.argmin(axis=1)
    share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
    return np.where(known, np.array(trees.languages, object)[best], UNKNOWN), np.where(known, share, 0.0)


def predict_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Fit on the labelled documents outside `held_out`, a condition on doc_id, and identify all."""
    trees = fit_languages(docs.where(~held_out))
    found = map_texts(docs, "lang_pred string, score double", lambda texts: list(identify(texts, trees)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with that language as `lang` and their other columns.

    Without any labels, all documents that have a letter stay as they are.
    """
    trees = fit_languages(docs)
    if not trees.languages:
        return keep_texts(docs, has_letter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            found = identify(texts, trees)[0]
            columns = [pa.array(found, pa.string()) if name == "lang" else part.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(found != UNKNOWN))

    names = docs.columns
    return docs.mapInArrow(run, docs.schema)


def predict_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all `documents`, learnt from three quarters of them."""
    folds, out = HELD_OUT
    return predict_languages(read_table(spark, folder, "documents"), fold("doc_id", folds) == out)
