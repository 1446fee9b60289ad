"""Exact centroid clustering of embeddings with a progressive search in Walsh-Hadamard space.

Vectors have `SIZE` components, each taken as the integer floor(`SCALE` * x). The
Walsh-Hadamard transform turns them into integer coefficients and keeps distances:
squared differences of all coefficients add up to `SIZE` times the squared
distance. Sorted by their number of sign changes, the first coefficients already
hold the coarse shape. The search adds up differences from coarse to fine. After
each step it drops the centroids that are strictly farther than one whose
distance is known in full; what is left is finished over all coefficients. So the
nearest centroid is exact, and of equally near ones the first wins.

Each round is one pass over the table. Tasks return a sum per centroid and
component, so what reaches the driver depends on the number of centroids alone.

A vector with another number of components, or with one that is null or not
finite, gets no row. Repeated rows count as often as they occur. With fewer
vectors than centroids, each vector starts one. Other columns are ignored. The
job fails if a distance doesn't fit a long, which takes components beyond 500,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.sources.tables import read_table

SIZE = 64
SCALE = 256
CENTROIDS = 40
ROUNDS = 5
SEED = 2
#: Coefficients known after each step of the search.
STEPS = (8, 16, 32, SIZE)
ROWS = 4_096
#: Doubles hold the squared distances of smaller components exactly; larger ones take Python integers.
EXACT = 1 << 15
_INTEGERS = np.frompyfunc(int, 1, 1)


def transform(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those with few sign changes first."""
    step = 1
    while step < SIZE:
        pairs = values.reshape(len(values), SIZE // step // 2, 2, step)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        values = values.reshape(len(values), SIZE)
        step *= 2
    return values[:, _by_sign_changes()]


def _by_sign_changes() -> np.ndarray:
    """The order of coefficients by the sign changes of the rows of the transform's matrix."""
    places = np.arange(SIZE)
    shared = places[:, None] & places
    odd = np.zeros_like(shared)
    while shared.any():
        odd ^= shared & 1
        shared >>= 1
    return np.argsort((odd[:, 1:] != odd[:, :-1]).sum(axis=1))


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows that can be used, and their components as whole numbers."""
    lists = column.cast(pa.large_list(pa.float64()))
    rows = np.flatnonzero(pc.equal(pc.list_value_length(lists), SIZE).fill_null(False).to_numpy(zero_copy_only=False))
    values = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE) * SCALE
    usable = np.isfinite(values).all(axis=1)
    return rows[usable], np.floor(values[usable])


class ProgressiveSearch:
    """Finds the nearest of some centroids, given as an array of Python integers."""

    def __init__(self, centroids: np.ndarray):
        self.whole = transform(centroids)
        self.small = bool(np.abs(centroids).max(initial=0) < EXACT)
        self.floats = self.whole.astype(float)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector of whole numbers."""
        if self.small and np.abs(vectors).max(initial=0) < EXACT:
            found, goals = transform(vectors), self.floats
        else:
            found, goals = transform(_INTEGERS(vectors)), self.whole
        coarse, level = found[:, :STEPS[0]], goals[:, :STEPS[0]]
        sums = (coarse ** 2).sum(axis=1)[:, None] - 2 * coarse @ level.T + (level ** 2).sum(axis=1)
        known = ((found - goals[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        row, number = np.nonzero(sums <= known[:, None])
        left = sums[row, number]
        for done, upto in zip(STEPS, STEPS[1:], strict=False):
            left = left + ((found[row, done:upto] - goals[number, done:upto]) ** 2).sum(axis=1)
            live = left <= known[row]
            row, number, left = row[live], number[live], left[live]
        least = np.minimum.reduceat(left, np.searchsorted(row, np.arange(len(found))))
        best = np.flatnonzero(left == least[row])
        return number[best[np.unique(row[best], return_index=True)[1]]], least // SIZE


def _assigned(batches: Iterator[pa.RecordBatch], search: ProgressiveSearch):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            rows, vectors = _integers(part.column("embedding"))
            if len(rows):
                yield part, rows, vectors, *search.nearest(vectors)


def first_centroids(vectors: DataFrame, count: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The integer vectors whose ids have the smallest digests with the seed, in the order of these."""
    usable = vectors.where((F.size("embedding") == SIZE) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * SCALE) == float("inf"))))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = usable.orderBy(digest.asc_nulls_last(), "embedding").limit(count).select("embedding").toArrow()
    return _INTEGERS(_integers(drawn["embedding"].combine_chunks())[1])


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of the vectors nearest to each."""
    search = ProgressiveSearch(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), SIZE), np.int64), np.zeros(len(centroids), np.int64)
        for _, _, found, number, _ in _assigned(batches, search):
            order = np.argsort(number, kind="stable")
            present, first = np.unique(number[order], return_index=True)
            sums[present] += np.add.reduceat(found[order].astype(np.int64), first)
            counts += np.bincount(number, minlength=len(centroids))
        cluster, place = np.nonzero(np.repeat(counts[:, None] > 0, SIZE, axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)),
             pa.array(sums[cluster, place]), pa.array(counts[cluster])], ["cluster", "place", "total", "n"])

    totals = (vectors.select("embedding").mapInArrow(add, "cluster int, place int, total long, n long")
              .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    after = centroids.copy()
    for row in totals.collect():
        after[row.cluster, row.place] = row.total // row.n
    return after


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Per vector (`vec_id`, `embedding`): its cluster, the squared distance to the centroid and the sums of these."""
    centroids = first_centroids(vectors, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    search = ProgressiveSearch(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows, _, number, distance in _assigned(batches, search):
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(pa.array(rows)), pa.array(number.astype(np.int32)),
                 pa.array(distance.tolist(), pa.int64())], ["vec_id", "cluster", "distance"])

    kind = dict(vectors.dtypes)["vec_id"]
    found = stored(vectors.select("vec_id", "embedding").mapInArrow(
        assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    by_cluster = F.array(*[F.struct(F.lit(inertia.get(k, 0)).cast("long").alias("total"), F.lit(digest).alias("digest"))
                           for k, digest in enumerate(digests)] or [F.lit(None).cast("struct<total: long, digest: string>")])
    own = F.get(by_cluster, F.col("cluster"))
    return found.select("vec_id", "cluster", "distance", own["total"].alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"), own["digest"].alias("centroid_sha256"))


def cluster_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all `embeddings`."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
