"""Token counts against the tokenizers library."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.packing import cut, token_ids
from ledgerflow.llm.tokens import PairMerger, ragged, token_counts, tokenizer_path, word_tokens
from ledgerflow.llm.words import as_texts

from llm.conftest import ODD_TEXTS, prose


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_path())


def odd_texts():
    pick = random.Random(3)
    signs = ["a", "b", "é", "é", "ß", "İ", "Σ", "日", "'s", "'", "12", "½", " ", "\t", "\n", " ", " ", "\x1c", "\r",
             "<|endoftext|>", "<|startoftext|>", "<|", "🙂", "ñ", "T", "aa", "̀", "%%%", ",", ".", "!", ";", "ﬁ", "​"]
    return [text or "" for text in ODD_TEXTS] + ["".join(pick.choices(signs, k=pick.randint(1, 40))) for _ in range(2000)]


def test_tokens_equal_the_library(library):
    texts = [*odd_texts(), prose(1, 2000), "aaaaaaaaab" * 50, "hahaha" * 90]
    with open(tokenizer_path(), encoding="utf-8") as file:
        merger = PairMerger(file.read())
    rows, kinds, tokens, starts, sizes = word_tokens(as_texts(pa.array(texts)), merger)
    for row, text in enumerate(texts):
        mine = kinds[rows == row]
        got = tokens[ragged(starts[mine], sizes[mine])] if len(mine) else np.zeros(0)
        assert got.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_tokens_stay_right_from_slice_to_slice(library, monkeypatch):
    texts = [*odd_texts(), prose(1, 2000)]
    with open(tokenizer_path(), encoding="utf-8") as file:
        merger = PairMerger(file.read())
    for kept in (1_000_000, 500):
        monkeypatch.setattr("ledgerflow.llm.tokens.KEPT_TOKENS", kept)
        for at in range(0, len(texts), 40):
            ids, _ = token_ids(as_texts(pa.array(texts[at:at + 40])), merger)
            wanted = [library.encode(text, add_special_tokens=False).ids + [0] for text in texts[at:at + 40]]
            assert ids.tolist() == sum(wanted, []), (kept, at)


def test_memory_is_small_beside_a_large_batch():
    text = prose(1, 400)
    batch = pa.RecordBatch.from_pydict({"doc_id": (rows := range(12_000_000 // len(text))), "text": [f"{k} {text}" for k in rows]})
    with open(tokenizer_path(), encoding="utf-8") as file:
        merger = PairMerger(file.read())
    tracemalloc.start()
    documents = sum(part.column("piece").to_pylist().count(0) for part in cut([batch], merger, 2048))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert documents == batch.num_rows
    assert peak < 100_000_000


def test_counts_and_limit(documents, library):
    texts = [*ODD_TEXTS, prose(2, 3000)]
    rows = token_counts(documents(texts, extra=("n_tokens",)), tokenizer_path()).collect()
    assert {tuple(row) for row in rows} == {
        (k, len((text or "").encode()), n := len(library.encode(text or "", add_special_tokens=False).ids), n > 2048)
        for k, text in enumerate(texts)}
