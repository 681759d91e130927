"""Clustering of vectors around centroids, with bounds that spare most distances.

A few pivots span a simplex.  A vector's distances to them, measured once and
kept, place it as the apex over that simplex (Connor et al., "High-dimensional
simplexes for supermetric search", 2017).  Of two apexes, the straight distance
is never above the vectors' own, and the distance with one of them below the
simplex is never below it.  So only centroids whose lower bound is within the
least upper bound are compared with the vector itself, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.tables import staged

#: Pivots, at most.
PIVOTS = 8
#: Components are kept within this, so that a squared distance of 64 of them fits a long.
MOST = 1 << 27


def whole_vectors(vectors: DataFrame, size: int = 64, scale: int = 64) -> DataFrame:
    """``(vec_id, point)`` of the rows whose ``embedding`` has ``size`` components, none null or non-finite.

    ``point`` holds ``floor(scale * component)``; what is beyond ``MOST``
    either way counts as ``MOST``.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(MOST)), F.lit(-MOST)).cast("int")
    kept = vectors.filter((F.size("embedding") == size) & finite)
    return kept.select(F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("point"))


def squared(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The exact squared distance of each point to ``other``, or to its own row of it."""
    gap = points.astype(np.int64) - other
    return np.einsum("ij,ij->i", gap, gap)


@dataclass(frozen=True)
class Simplex:
    """Pivots, and the map from distances to them to the coordinates of an apex."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, most: int = PIVOTS) -> Simplex:
        """Span a simplex over ``points``, each next pivot being the one farthest from those before."""
        chosen = [0]
        while True:
            simplex = cls(points[chosen], _corners(points[chosen]))
            height = simplex.apexes(points)[:, -1]
            if len(chosen) == min(most, len(points)) or height.max() <= 0.01 * np.sqrt(squared(points, points[0]).max()):
                return simplex
            chosen.append(int(height.argmax()))

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of each point over the simplex: its place within, and its height above."""
        distances = np.stack([squared(points, pivot) for pivot in self.pivots], axis=1).astype(float)
        inner = (distances[:, :1] - distances[:, 1:] + (self.corners**2).sum(axis=1)) / 2
        place = np.linalg.solve(self.corners, inner.T).T if len(self.corners) else inner
        return np.column_stack([place, np.sqrt(np.maximum(distances[:, 0] - (place**2).sum(axis=1), 0))])


def _corners(pivots: np.ndarray) -> np.ndarray:
    """The pivots after the first, as seen from it, in as many dimensions as there are of them."""
    sides = (pivots[1:] - pivots[0].astype(np.int64)).astype(float)
    return np.linalg.cholesky(sides @ sides.T) if len(sides) else np.zeros((0, 0))


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first of several, and the squared distance."""
    over = simplex.apexes(centroids)
    inside = ((apexes[:, None, :-1] - over[None, :, :-1]) ** 2).sum(axis=2)
    height, heights = apexes[:, -1:], over[:, -1]
    # Room for rounding, which is far smaller than this share of the distances it comes from.
    room = 1e-6 * ((apexes**2).sum(axis=1)[:, None] + (over**2).sum(axis=1)) + 1e-6
    near = inside + (height - heights) ** 2 - room <= (inside + (height + heights) ** 2 + room).min(axis=1)[:, None]
    best, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(near[:, number])
        distance = squared(points[rows], centroid)
        closer = distance < least[rows]
        best[rows[closer]], least[rows[closer]] = number, distance[closer]
    return best, least


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _apex_column(simplex: Simplex) -> Callable:
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column("point"), np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes))], ["vec_id", "point", "apex"])

    return placed


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            points = _matrix(batch.column("point"), np.int64)
            yield batch, points, *nearest(points, _matrix(batch.column("apex"), float), centroids, simplex)


def _moved(cached: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, points, cluster, _ in _assigned(batches, centroids, simplex):
            order = np.argsort(cluster, kind="stable")
            used, first = np.unique(cluster[order], return_index=True)
            sums, counts = np.add.reduceat(points[order], first), np.diff(np.append(first, len(order)))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts), pa.array(list(sums))], ["cluster", "count", "sums"])

    sums = cached.mapInArrow(summed, "cluster long, count long, sums array<long>")
    totals = sums.groupBy("cluster").agg(F.sum("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]))
    moved = centroids.copy()
    for cluster, count, total in totals.collect():
        moved[cluster] = [x // count for x in total]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors(vec_id, embedding)`` by Lloyd's rounds in whole numbers.

    Vectors are as :func:`whole_vectors` keeps them.  The first centroids are
    those with the least SHA-256 of ``<seed>:<vec_id>``, rows without an id
    last; fewer vectors make fewer clusters.  In each round every vector goes to
    its nearest centroid, the first of several, and every centroid to the
    floored mean of its vectors.  Returns one row per vector: ``vec_id``,
    ``cluster``, ``distance`` (squared, to the last centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``.  Rows that repeat an id count each; no
    vectors give no rows; other columns are ignored.
    """
    spark, points = vectors.sparkSession, whole_vectors(vectors, size, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([row["point"] for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], _RESULT)
    simplex = Simplex.over(centroids)
    cached = staged(points.mapInArrow(_apex_column(simplex), "vec_id long, point array<int>, apex array<double>"), "apexes")
    for _ in range(rounds):
        centroids = _moved(cached, centroids, simplex)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, simplex):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = staged(cached.mapInArrow(numbered, "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    about = [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()]
    ends = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(ends), "cluster").select(*[name.split()[0] for name in _RESULT.split(", ")])


_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
