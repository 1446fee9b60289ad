"""Packings hold every token once, and few sequences are used."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from ledgerflow.llm.packing import cross, evolve, fill, pack, pack_documents
from ledgerflow.llm.tokens import tokenizer_path

from llm.conftest import ODD_TEXTS, prose


def check_sequences(rows, capacity):
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_documents_are_packed_whole(documents):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path())
    texts = [*ODD_TEXTS, *(prose(k, 60 * k) for k in range(1, 30))]
    rows = pack_documents(documents([*enumerate(texts), (3, texts[3]), (None, None)], extra=("length",)), tokenizer_path()).collect()
    total = sum(row.length for row in rows)
    assert check_sequences(rows, 2048) <= total // 2048 + 2
    wanted = []
    for doc, text in [*enumerate(texts), (3, texts[3]), (None, None)]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted += [(doc, k, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048]))
                   for k, at in enumerate(range(0, len(ids), 2048))]
    assert sorted(wanted, key=str) == sorted((tuple(row)[:5] for row in rows), key=str)


def test_shards_and_islands(spark):
    rng = np.random.default_rng(1)
    rows = [(k, 0, 0, int(size), k) for k, size in enumerate(rng.integers(1, 101, 3000))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = pack(pieces, capacity=100, shard_size=700).collect()
    assert sorted(row.doc_id for row in packed) == list(range(3000))
    assert check_sequences(packed, 100) <= 1.03 * sum(row[3] for row in rows) / 100
    assert pack(pieces.limit(0)).count() == 0


def test_children_hold_every_piece_and_evolution_helps():
    rng = np.random.default_rng(2)
    sizes = rng.integers(20, 60, 400)
    one, other = (evolve(sizes, [], 100, seed, generations=0) for seed in (1, 2))
    child = cross(sizes, one, other, 100, rng)
    assert child.min() == 0 and fill(sizes, child).max() <= 100 and fill(sizes, child).min() > 0
    assert evolve(sizes, [one, other], 100, 3, generations=60).max() <= one.max()


def test_crossover_brings_random_packings_near_the_least_number():
    sizes = np.random.default_rng(5).gamma(1.5, 400, 4000).astype(int).clip(1, 2048)
    least = -(-sizes.sum() // 2048)
    random, bred = (evolve(sizes, [], 2048, 7, generations).max() + 1 for generations in (0, 25))
    assert bred - least <= 2 < random - least
