"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "word", "Ünï cödé wörds", "日本語の文章", "a\x00b", "!!! ??? ...", "x" * 5000,
             "the " * 3000, "é combining", "🙂🙂 faces 🙂", "0 1 2 3 4 5 6 7 8 9"]


def prose(seed: int, words: int) -> str:
    """Invented words in random order."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "ke", "lo", "mi", "nu", "ter", "so", "ra"]) for _ in range(pick.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of (doc_id, text) rows or of texts."""
    def make(texts, partitions=3, extra=()):
        rows = [row if isinstance(row, tuple) else (k, row) for k, row in enumerate(texts)]
        schema = ", ".join(["doc_id long, text string", *(f"{name} string" for name in extra)])
        return spark.createDataFrame([(*row, *["other"] * len(extra)) for row in rows], schema).repartition(partitions)
    return make
