"""Best-fit packing of tokenised documents into training sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut. The pieces are dealt out to shards of about `SHARD` pieces, each
packed by `ISLANDS` islands that run as separate tasks. An island starts from
random packings and breeds better ones: a child takes whole well-filled sequences
from one parent, and those well-filled sequences of the other parent that hold none
of their pieces; the displaced pieces go where they fit best, large ones first.
Between rounds the best packing of each island moves on to the next one. In the last
round a best fit of all pieces by size competes too, so no packing is worse than that.
The best packing of a shard is used; a shard wastes at most about one sequence.

A null or empty text is a document of only the end token. Repeated rows are
packed as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import PairMerger, ragged, tokenizer_path, word_tokens
from ledgerflow.llm.words import Texts, id_text, text_chunks
from ledgerflow.session import materialize
from ledgerflow.sources.tables import read_table

CAPACITY = 2048
END = 0
SHARD = 20_000
ISLANDS = 3
ROUNDS = 2
GENERATIONS = 25
POPULATION = 6


def token_ids(texts: Texts, merger: PairMerger) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all rows with the end token after each row, and the rows' offsets."""
    rows, kinds, tokens, starts, sizes = word_tokens(texts, merger)
    counts = np.bincount(rows, sizes[kinds], len(texts)).astype(np.int64)
    ids = tokens[ragged(starts[kinds], sizes[kinds])]
    ids = np.insert(ids, np.cumsum(counts), END).astype("<u4")
    return ids, np.concatenate([[0], np.cumsum(counts + 1)])


def cut(batches: Iterator[pa.RecordBatch], merger: PairMerger, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of the documents in the batches."""
    for part, texts in text_chunks(batches):
        ids, offsets = token_ids(texts, merger)
        pieces = -(-np.diff(offsets) // capacity)
        row = np.repeat(np.arange(len(texts)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = offsets[row] + piece * capacity
        end = np.minimum(begin + capacity, offsets[row + 1])
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
             pa.array(piece * capacity), pa.array(end - begin), pa.array(sums, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, piece, start, length and a checksum of the ids."""
    with open(tokenizer, encoding="utf-8") as file:
        merger = PairMerger(file.read())
    docs = id_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda batches: cut(batches, merger, capacity),
                           f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, order: np.ndarray, bins: np.ndarray, room: list[int], capacity: int) -> int:
    """Put the pieces of `order` where least room is left over; `bins` gets their places. Returns the bin count."""
    with_room: dict[int, list[int]] = {}
    filled = 0
    for number, left in enumerate(room):
        if left:
            with_room.setdefault(left, []).append(number)
            filled |= 1 << left
    count = len(room)
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fits = filled >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            number = with_room[left].pop()
            if not with_room[left]:
                filled ^= 1 << left
        else:
            number, left, count = count, capacity, count + 1
        bins[item] = number
        if left > size:
            with_room.setdefault(left - size, []).append(number)
            filled |= 1 << left - size
    return count


def fill(sizes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Tokens in each bin."""
    return np.bincount(bins, sizes).astype(np.int64)


def fitness(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better, then more unequal ones, which leave room in one place."""
    used = fill(sizes, bins)
    return -len(used), float((used.astype(np.float64) ** 2).sum())


def cross(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two packings: half of the best-filled bins of `other`, injected whole into `one`.

    The bins of `one` that lose a piece to them are broken up, and so are its thinnest ones.
    """
    used = fill(sizes, other)
    full = used >= np.quantile(used, 0.5)
    injected = (full & (rng.random(len(used)) < 0.5))[other]
    mine = fill(sizes, one)
    broken = mine < np.quantile(mine, 0.4)
    broken[one[injected]] = True
    displaced = np.flatnonzero(broken[one] & ~injected)
    kept = ~broken[one]
    child = np.full(len(one), -1)
    _, child[kept] = np.unique(one[kept], return_inverse=True)
    _, numbers = np.unique(other[injected], return_inverse=True)
    child[injected] = numbers + child.max() + 1
    settled = child >= 0
    room = (capacity - fill(sizes[settled], child[settled])).tolist() if settled.any() else []
    best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], child, room, capacity)
    return child


def packed_in(sizes: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    """The best-fit packing of all pieces in the given order."""
    bins = np.zeros(len(sizes), np.int64)
    best_fit(sizes, order, bins, [], capacity)
    return bins


def evolve(sizes: np.ndarray, migrants: list[np.ndarray], capacity: int, seed: int,
           generations: int = GENERATIONS, population: int = POPULATION) -> np.ndarray:
    """The best packing after some generations that start from the migrants and from random packings.

    Stops early once no packing could have fewer bins.
    """
    rng = np.random.default_rng(seed)
    packings = list(migrants)
    while len(packings) < population:
        packings.append(packed_in(sizes, rng.permutation(len(sizes)), capacity))
    packings.sort(key=lambda bins: fitness(sizes, bins), reverse=True)
    least = -(-int(sizes.sum()) // capacity)
    for _ in range(generations):
        if packings[0].max() + 1 == least:
            break
        one, other = rng.permutation(len(packings))[:2]
        packings.append(cross(sizes, packings[one], packings[other], capacity, rng))
        packings.sort(key=lambda bins: fitness(sizes, bins), reverse=True)
        packings.pop()
    return packings[0]


_ORDER = ["length", "doc_id", "piece", "start", "ids_crc32"]


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_size: int = SHARD, islands: int = ISLANDS,
         rounds: int = ROUNDS) -> DataFrame:
    """Give every piece of the stored table `pieces` a sequence and an offset there."""
    shards = pieces.count() // shard_size + 1
    dealt = pieces.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
    everywhere = dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))

    def breeding(last: bool) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        def breed(key: tuple, own: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
            sizes = own.sort_values(_ORDER)["length"].to_numpy()
            packings = [np.array(bins) for bins in guests["bins"]]
            if last:
                packings.append(packed_in(sizes, np.argsort(-sizes, kind="stable"), capacity))
            best = evolve(sizes, packings, capacity, seed=int(key[0]) * islands + int(key[1]))
            return pd.DataFrame({"shard": [key[0]], "island": [key[1]], "bins": [best.astype(np.int32)],
                                 "count": [int(best.max()) + 1]})

        return breed

    def place(key: tuple, own: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(_ORDER).drop(columns="shard")
        own["sequence_id"] = np.array(best["bins"].iloc[0], np.int64) + (int(key[0]) << 32)
        own = own.sort_values("sequence_id", kind="stable")
        own["offset"] = own.groupby("sequence_id")["length"].cumsum() - own["length"]
        return own

    schema = "shard long, island int, bins array<int>, count int"
    elites = pieces.sparkSession.createDataFrame([], schema)
    for number in range(1, rounds + 1):
        bred = (everywhere.groupBy("shard", "island").cogroup(elites.groupBy("shard", "island"))
                .applyInPandas(breeding(number == rounds), schema))
        elites = materialize(bred)
        elites = elites.unionByName(elites.withColumn("island", (F.col("island") + 1) % islands))
    best = elites.groupBy("shard").agg(F.min_by("bins", F.struct("count", "island")).alias("bins"))
    return dealt.groupBy("shard").cogroup(best.groupBy("shard")).applyInPandas(
        place, f"{_ddl(pieces)}, sequence_id long, offset long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut all documents into pieces and pack them."""
    return pack(materialize(token_pieces(docs, tokenizer, capacity)), capacity)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all `documents`."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
