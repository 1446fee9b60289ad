"""Near words, forms and roots against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import spelling
from ledgerflow.llm.spelling import spelling_variants

from llm.conftest import ODD_TEXTS, prose


def are_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(texts):
    lower = str.maketrans(spelling._UPPER, spelling._LOWER)
    counts = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if are_near(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return found


def misspelt_texts():
    """Made-up words, some with a letter changed, and chains in which each word is twice as frequent as the one before."""
    pick = random.Random(9)
    words = [word for word in set(prose(1, 400).split()) if len(word) > 4] + ["Élèves", "straße", "x" * 80, "x" * 81, "y" * 63, "y" * 64]
    texts = [*ODD_TEXTS]
    for _ in range(300):
        row = []
        for word in pick.choices(words, k=30):
            k, change = pick.randrange(len(word)), pick.random()
            row.append(word[:k] + pick.choice(["", "e", "é"]) + word[k + (change < 0.1):] if change < 0.2 else word)
        texts.append(" ".join(pick.choice([word, word.upper(), word.title()]) for word in row))
    chain = [("zzzzz" + "abcdefgh"[:k] , 3 * 2 ** k) for k in range(8)]
    return texts + [" ".join([word] * n) for word, n in chain]


@pytest.mark.parametrize("blocks", [1 << 22, 1])
def test_equals_comparison_of_all_words(documents, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", blocks)
    texts = misspelt_texts()
    got = spelling_variants(documents(texts, extra=("word", "n"))).collect()
    assert len(got) == len({row.word for row in got}) and set(map(tuple, got)) == plain(texts)


def test_tables_without_words(documents):
    assert spelling_variants(documents([None, "", "a b c", "unique"])).count() == 0
    assert spelling_variants(documents([])).count() == 0
