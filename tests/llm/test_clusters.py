"""Clustering against plain whole-number rounds, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from lakeledger.llm import clusters
from lakeledger.session import read_table

SCHEMA = "vec_id long, embedding array<float>, point int, cluster string"


def by_hand(rows, count, rounds, size):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [max(-(1 << 27), min(1 << 27, x)) for x in v]) for i, v in kept]
    rank = lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=rank)[:count]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for left in range(rounds, -1, -1):
        nearest = [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
        for n in range(len(centroids)) if left else ():
            members = [v for (_, v), (_, m) in zip(kept, nearest) if m == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    inertia = [sum(d for d, m in nearest if m == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i if i is not None else -1), n, d, inertia[n], sum(inertia), digest[n]) for (i, _), (d, n) in zip(kept, nearest))


def found_of(df):
    return sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in df.collect())


@pytest.mark.parametrize("kind", ["groups", "line", "alike", "few"])
def test_clusters_as_by_hand(spark, kind):
    rng = np.random.default_rng(3)
    size = 6
    base = {
        "groups": rng.normal(size=(5, size))[rng.integers(0, 5, 120)] + rng.normal(0, 0.05, (120, size)),
        "line": np.outer(rng.integers(-9, 9, 90), np.ones(size)) / 7,  # many ties, and pivots that span no more than a line
        "alike": np.ones((40, size)) / 3,
        "few": rng.normal(size=(3, size)),
    }[kind]
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(base)]
    if kind != "few":
        rows += rows[:4] + [(None, rows[0][1], 0, "x"), (900, [1e30] * size, 0, "x")]
    rows += [(901, None, 0, "x"), (902, [], 0, "x"), (903, [0.5] * (size - 1), 0, "x")]
    rows += [(904 + i, [0.5] * (size - 1) + [odd], 0, "x") for i, odd in enumerate([None, math.nan, math.inf])]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=8, rounds=3, size=size)
    assert found_of(found) == by_hand(rows, 8, 3, size)


def test_bounds_hold_and_spare_distances(spark, sf001):
    """The true distance lies between the bounds, and most centroids are ruled out without it."""
    rows = clusters.whole_vectors(read_table(spark, sf001, "embeddings")).collect()
    points = np.array([r["point"] for r in rows], np.int64)
    simplex = clusters.Simplex.over(points[:16])
    apexes, over = simplex.apexes(points), simplex.apexes(points[:16])
    for number in range(16):
        true = np.sqrt(clusters.squared(points, points[number]))
        inside = ((apexes[:, :-1] - over[number, :-1]) ** 2).sum(axis=1)
        assert (np.sqrt(inside + (apexes[:, -1] - over[number, -1]) ** 2) <= true + 1e-3).all()
        assert (np.sqrt(inside + (apexes[:, -1] + over[number, -1]) ** 2) >= true - 1e-3).all()
    best, least = clusters.nearest(points, apexes, points[:16], simplex)
    every = np.stack([clusters.squared(points, p) for p in points[:16]], axis=1)
    assert (best == every.argmin(axis=1)).all() and (least == every.min(axis=1)).all()


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 0, "x")], SCHEMA)
    assert clusters.cluster_vectors(empty).count() == 0
    assert clusters.cluster_vectors(empty.limit(0)).count() == 0
