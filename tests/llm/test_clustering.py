"""Clusters against a plain integer k-means, and the progressive search against all distances."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ledgerflow.llm.clustering import ProgressiveSearch, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, count, rounds):
    vectors = [(key, [math.floor(256 * x) for x in row]) for key, row in rows
               if row and len(row) == 64 and all(x is not None and math.isfinite(x) for x in row)]
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [row for _, row in order[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(row, c, strict=True)), k) for k, c in enumerate(centroids)) for _, row in vectors]

    for _ in range(rounds):
        found = [k for _, k in assign()]
        for k in set(found):
            own = [row for (_, row), j in zip(vectors, found, strict=True) if j == k]
            centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for d, j in found if j == k) for k in range(len(centroids))]
    return sorted((key, k, d, inertia[k], sum(inertia), digests[k]) for (key, _), (d, k) in zip(vectors, found, strict=True))


def rounded(row):
    return None if row is None else [None if x is None else float(np.float32(x)) for x in row]


@pytest.fixture(scope="module")
def vectors():
    pick = random.Random(3)
    middles = [[pick.gauss(0, 0.2) for _ in range(64)] for _ in range(9)]
    rows = [[x + pick.gauss(0, 0.1) for x in pick.choice(middles)] for _ in range(400)]
    rows += rows[:30] + [[0.0] * 64] * 20
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None, *[0.1] * 63], [math.nan, *[0.1] * 63], [math.inf, *[0.1] * 63]]
    return [(k, rounded(row)) for k, row in enumerate(rows + odd)]


@pytest.mark.parametrize("count,rounds", [(12, 3), (1, 1), (600, 1)])
def test_equals_plain_clustering(spark, vectors, count, rounds):
    table = spark.createDataFrame([(*row, "other") for row in vectors], SCHEMA).repartition(3)
    assert sorted(map(tuple, cluster_vectors(table, count, rounds).collect())) == plain(vectors, count, rounds)


def test_large_components_stay_exact(spark):
    pick = random.Random(4)
    rows = [(k, rounded([pick.uniform(-9e4, 9e4) for _ in range(64)])) for k in range(40)] + [(99, [0.25] * 64)]
    table = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA)
    assert sorted(map(tuple, cluster_vectors(table, 5, 2).collect())) == plain(rows, 5, 2)


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, "x"), (2, [1.0], "x")], SCHEMA)
    assert cluster_vectors(table).count() == cluster_vectors(table.limit(0)).count() == 0


def test_search_takes_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-3, 4, (30, 64))
    centroids[7] = centroids[21] = centroids[3]
    vectors = np.concatenate([rng.integers(-3, 4, (500, 64)), centroids]).astype(float)
    number, distance = ProgressiveSearch(centroids.astype(object)).nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(number, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))
