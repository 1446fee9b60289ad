"""Removed bytes against a plain search for earlier equal strings."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import repeats
from ledgerflow.llm.repeats import RunLengthIndex, remove_repeats, repeat_report

from llm.conftest import ODD_TEXTS, prose


def plain(rows):
    seen, found = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, out in zip(data, gone, strict=True) if not out)
        found[doc] = (len(data), sum(gone), sum(out for out, _ in groupby(gone)), hashlib.sha256(kept).hexdigest())
    return found


def mixed_texts():
    pick, passages = random.Random(5), [prose(k, 40) for k in range(4)]
    texts = [*ODD_TEXTS, "ab" * 300, "é" * 99, "x" * 100, "x" * 99]
    for k in range(60):
        parts = [prose(100 + k, pick.randint(0, 40)), pick.choice(passages)[pick.randint(0, 30):][:pick.randint(60, 250)],
                 prose(200 + k % 7, 20)]
        texts.append(" ".join(pick.sample(parts, 3)))
    return texts


@pytest.mark.parametrize("sample", [64, 1])
def test_equals_plain_search(documents, monkeypatch, sample):
    if sample == 1:
        monkeypatch.setattr(repeats.hot_anchors, "__defaults__", (1, 500))
        monkeypatch.setattr(repeats, "GROUP_BYTES", 3_000)
    rows = list(enumerate(mixed_texts()))
    found = repeat_report(documents(rows, extra=("ranges", "start"))).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == plain(rows)


def test_widely_shared_passage_is_split_between_tasks(documents, monkeypatch):
    class SmallIndex(RunLengthIndex):
        def __init__(self, texts, length):
            assert sum(map(len, texts)) < 20_000
            super().__init__(texts, length)

    monkeypatch.setattr(repeats, "RunLengthIndex", SmallIndex)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 4_000)
    rows = [(k, " ".join([prose(1_000 + k, 20), prose(1, 60), prose(2_000 + k, 20)])) for k in range(300)]
    assert {row.doc_id: tuple(row)[1:] for row in repeat_report(documents(rows)).collect()} == plain(rows)


def test_texts_are_cut_and_unclear_ids_left_whole(documents):
    text = prose(1, 60)
    docs = documents([(1, text), (2, "new " + text + " end"), (3, text), (3, text), (None, text), (4, None)], extra=("ranges",))
    kept = remove_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted((str(row.doc_id), row.text) for row in kept.collect() if row.text) == [
        ("1", text), ("2", "new  end"), ("3", text), ("3", text), ("None", text)]
    assert repeat_report(documents([])).count() == 0


def test_text_ids_and_clashing_columns(documents):
    text = prose(1, 60)
    docs = documents([(1, text), (2, text), (3, text)], extra=("removed_ranges", "doc_id_ranges"))
    named = docs.withColumn("doc_id", F.when(F.col("doc_id") == 3, "b2").otherwise(F.col("doc_id").cast("string")))
    assert sorted((row.doc_id, row.n_removed) for row in repeat_report(named).collect()) == [("1", 0), ("2", len(text)), ("b2", 0)]
    assert {tuple(row) for row in remove_repeats(named).collect()} == {
        ("1", text, "other", "other"), ("2", "", "other", "other"), ("b2", text, "other", "other")}


def test_index_finds_earlier_strings():
    rng = random.Random(8)
    texts = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 40))) for _ in range(50)]
    seen, wanted = set(), []
    for text in texts:
        for k in range(len(text) + 1):
            part = text[k:k + 8]
            wanted.append(len(part) == 8 and part in seen)
            seen.add(part)
    assert np.array_equal(RunLengthIndex(texts, 8).repeats(), wanted)
