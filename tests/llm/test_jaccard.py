"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerflow.llm.components import components
from ledgerflow.llm.jaccard import band_count, keep_one_each, local_roots, near_duplicates

from llm.conftest import ODD_TEXTS, prose
from llm.test_decontaminate import words_of


def edited(text, seed, changes):
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = prose(pick.random(), 1)
    return " ".join(words)


def plain(rows):
    sets = []
    for _, text in rows:
        words = words_of(text)
        size = min(5, len(words))
        sets.append({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set())
    links = [{j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    least = {}
    for (doc, _), root in zip(rows, group, strict=True):
        least[root] = min(least.get(root, doc), doc)
    return sorted((doc, least[root], len(found)) for (doc, _), root, found in zip(rows, group, links, strict=True))


@pytest.mark.parametrize("block", [200, 7])
def test_equals_all_pairs(documents, block):
    texts = list(ODD_TEXTS)
    for seed, size in ((1, 150), (2, 60), (3, 400)):
        base = prose(seed, size)
        texts += [edited(base, k, k % 5) for k in range(25)] + [base] * 4
    words = prose(4, 400).split()
    texts += [" ".join(words[k:k + 100]) for k in (10, 50, 0, 40, 20, 60, 30)]
    texts += [prose(seed, 5) for seed in range(5)] + ["word", "two words", "Two, words"]
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    found = near_duplicates(documents([*rows, (5, texts[20])], extra=("size", "node")), block=block).collect()
    assert sorted(map(tuple, found)) == plain([*rows, (5, texts[20])])


def test_one_of_each_class_stays(documents):
    base = prose(7, 100)
    docs = documents([(5, base), (3, base + " end"), (8, prose(8, 50)), (9, None), (10, None), (None, "x y"), (None, "x y")],
                     extra=("class_id",))
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["10", "3", "8", "9", "None", "None"]
    assert near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 20)] + [(50, 50)]
    random.Random(4).shuffle(chain)
    found = {row.node: row.root for row in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(7, 20), 7)}


def test_links_in_the_middle_connect_groups():
    linked = np.zeros((5, 5), bool)
    for a, b in ((0, 2), (1, 3), (2, 3)):
        linked[a, b] = linked[b, a] = True
    assert local_roots(linked).tolist() == [0, 0, 0, 0, 4]


def test_more_recall_takes_more_bands():
    assert band_count(0.8, 0.99) < band_count(0.8, 0.9999) and band_count(1 / 2, 0.5, 1) == 1
