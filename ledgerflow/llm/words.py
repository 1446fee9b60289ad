"""Words of Arrow text columns as NumPy arrays, without a Python object per word.

A word is a longest run of ASCII digits, ASCII letters and non-ASCII characters.
In UTF-8 every byte of a non-ASCII character is 0x80 or more, so words can be
found byte by byte. ASCII letters are lower-cased, other characters are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Texts:
    """Texts of some rows as one byte array; row r is data[offsets[r]:offsets[r + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, r: int) -> bytes:
        return self.data[self.offsets[r]:self.offsets[r + 1]].tobytes()


@dataclass
class Words:
    """Words in text order: 64-bit hashes, byte spans and rows; row r has words first[r]:first[r + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray


def as_texts(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column; nulls become empty texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset)
    if data is None or offsets[0] == offsets[-1]:
        return Texts(np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64))
    size = int(offsets[-1] - offsets[0])
    return Texts(np.frombuffer(data, dtype=np.uint8, count=size, offset=int(offsets[0])), offsets - offsets[0])


def text_chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches with about `chunk_bytes` of text each, so memory stays bounded.

    Rows are never split; a longer text forms a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = as_texts(batch.column(text)).offsets
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            part = batch.slice(start, stop - start)
            yield part, as_texts(part.column(text))
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, read eight bytes at a time."""
    padded = np.zeros((len(data) // 8 + 2) * 8, dtype=np.uint8)
    padded[:len(data)] = data
    lanes = padded.view(np.uint64)
    hashes = (ends - starts).astype(np.uint64)
    at, left, live = starts, ends - starts, None
    while len(at):
        shift = ((at & 7) << 3).astype(np.uint64)
        lane = at >> 3
        value = lanes[lane] >> shift
        value |= (lanes[lane + 1] << (np.uint64(63) - shift)) << np.uint64(1)
        value &= _MASKS[np.minimum(left, 8)]
        if live is None:
            hashes = mix(hashes * _STEP ^ value)
        else:
            hashes[live] = mix(hashes[live] * _STEP ^ value)
        longer = np.flatnonzero(left > 8)
        live = longer if live is None else live[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return hashes


def find_runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of one kind within one row; kind 0 forms no runs."""
    changes = np.ones(len(kinds) + 1, dtype=bool)
    changes[1:-1] = kinds[1:] != kinds[:-1]
    changes[offsets] = True
    starts = np.flatnonzero(changes[:-1] & (kinds != 0))
    stops = changes[1:] & (kinds != 0)
    return starts, np.flatnonzero(stops) + 1


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def split_words(texts: Texts) -> Words:
    """The words of every row."""
    starts, ends = find_runs(_IS_WORD[texts.data], texts.offsets)
    first = np.searchsorted(starts, texts.offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(hash_spans(lower_bytes(texts.data), starts, ends), starts, ends, rows, first)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of `size` consecutive values, for every start; runs across rows are the caller's to drop."""
    count = max(len(words) - size + 1, 0)
    grams = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        grams = grams * _STEP + words[k:k + count]
    return mix(grams)


def row_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the runs of `size` words that lie within one row."""
    grams = gram_hashes(words.hashes, size)
    inside = np.flatnonzero(words.rows[:len(grams)] == words.rows[size - 1:]) if len(grams) else np.zeros(0, np.int64)
    return grams[inside], inside


def id_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the id and text columns, under the names `doc_id` and `text`."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))


def map_texts(docs: DataFrame, schema: str, score, doc_id: str = "doc_id", text: str = "text",
              chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: `doc_id`, then the columns that `score(texts)` returns in schema order.

    `score` gets the texts of some rows and returns a list of arrays with one entry for each row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, chunk_bytes=chunk_bytes):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, score(texts))], names)

    kind = docs.select(F.col(doc_id)).dtypes[0][1]
    names = ["doc_id", *(field.split()[0] for field in schema.split(", "))]
    return id_text(docs, doc_id, text).mapInArrow(run, f"doc_id {kind}, {schema}")


def keep_texts(docs: DataFrame, keep, text: str = "text") -> DataFrame:
    """The rows, with all their columns, for which `keep(texts)` is true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, text):
            yield part.filter(pa.array(keep(texts)))

    return docs.mapInArrow(run, docs.schema)
