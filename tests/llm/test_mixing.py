"""Quotas against seats given one by one, targets against repeated sharing, and what the mix takes."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ledgerflow.llm.mixing import apportion, mix_sources

from llm.conftest import ODD_TEXTS, prose


def test_quotas_equal_seats_given_one_by_one(spark):
    pick = random.Random(1)
    groups = {g: (pick.randint(0, 400), [pick.choice([0, 1, 5, 7, 1000, pick.randint(1, 90)]) for _ in range(pick.randint(1, 30))])
              for g in range(25)}
    rows = [(g, k, votes, seats) for g, (seats, all_votes) in groups.items() for k, votes in enumerate(all_votes)]
    table = spark.createDataFrame(rows, "g int, k int, votes long, seats long")
    got = {(row.g, row.k): row.quota for row in apportion(table, "votes", "seats", ["g"], ["k"]).collect()}
    for g, (seats, votes) in groups.items():
        quotas = [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            quotas[max(range(len(votes)), key=lambda k: (votes[k] / (2 * quotas[k] + 1), -k))] += 1
        assert [got[g, k] for k in range(len(votes))] == quotas


def shared(sizes, weights, most):
    """Targets by sharing the excess again until no source is above its limit."""
    order = sorted(sizes, key=lambda source: (source is None, (source or "").encode()))
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[source] for source in full)
        total = sum(weight[source] for source in order if source not in full)
        targets = {source: most * sizes[source] if source in full else rest * weight[source] / total for source in order}
        above = {source for source in order if source not in full and targets[source] > most * sizes[source]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("seed", [1, 2])
def test_the_mix_meets_its_targets(spark, seed):
    pick = random.Random(seed)
    names = ["big"] * 8 + ["a", "b", "Z", "é", "", None, "tiny", "empty"]
    rows = [(k, "" if (source := pick.choice(names)) == "empty" else prose(k, 2 if source == "tiny" else pick.randint(0, 300)), source)
            for k in range(600)]
    rows += [(1_000 + k, text, "odd") for k, text in enumerate(ODD_TEXTS)] + rows[:5] + [(None, "no id", "a")]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, source string, size string")
    found = mix_sources(docs.repartition(5))
    got = found.collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(2)).collect()))
    count = {str((key, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))) for key, text, _ in rows}
    assert {str((row.doc_id, row.size)) for row in got} == count
    sizes, taken, own = defaultdict(int), defaultdict(int), {key: source for key, _, source in rows}
    for row in got:
        assert 0 <= row.taken <= 3 * row.size
        sizes[own[row.doc_id]] += row.size
        taken[own[row.doc_id]] += row.taken
    targets = shared(sizes, (1, 2, 3), 3)
    block = sum(sizes.values()) / 20_000
    for row in got:
        assert row.source_size == sizes[own[row.doc_id]]
        assert row.target == pytest.approx(targets[own[row.doc_id]])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=2 * block + 2)


def test_tables_without_words(documents):
    docs = documents([None, "", " "], extra=("source",))
    assert {(row.size, row.source_size, row.target, row.taken) for row in mix_sources(docs).collect()} == {(0, 0, 0.0, 0)}
    assert mix_sources(docs.limit(0)).count() == 0
