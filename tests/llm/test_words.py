"""Slices of text columns, and the memory that working on them takes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerflow.llm.repeats import segments
from ledgerflow.llm.words import text_chunks

from llm.conftest import prose


def test_memory_is_small_beside_a_large_batch():
    text = prose(1, 400)
    batch = pa.RecordBatch.from_pydict({"text": [f"{k} {text}" for k in range(8_000_000 // len(text))]})
    tracemalloc.start()
    rows = 0
    for part, texts in text_chunks([batch]):
        segments(texts, np.zeros(0, np.uint64))
        rows += part.num_rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == batch.num_rows
    assert peak < 120_000_000
