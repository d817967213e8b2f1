"""Centroid clustering against a version that compares every vector with every centroid in plain integers."""

import hashlib
import math

import numpy as np

from courtside.llm.clusters import VantageTree, centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance int"


def by_hand(rows, clusters, rounds, width):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for k in set(own):
            members = [v for (_, v), c in zip(kept, own) if c == k]
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), centroids


def test_clusters_of_vectors_with_ties_and_unusable_rows(spark):
    r = np.random.default_rng(3)
    rows = [(i, (r.integers(-3, 3, 4) / 64).tolist()) for i in range(300)]
    rows += [(i, v) for i, (_, v) in enumerate(rows[:40], 300)]
    rows += [(7, rows[7][1]), (7, rows[8][1]), (400, None), (401, []), (402, [1.0] * 5), (403, [1.0, None, 0.0, 0.0]), (404, [math.nan] * 4), (405, [math.inf, 0.0, 0.0, 0.0]), (406, [-0.001, 0.0, 5.5, 9.0])]
    vectors = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(4)
    found, centroids = centroid_clusters(vectors, clusters=9, width=4)
    wanted, ends = by_hand(rows, 9, 3, 4)
    assert sorted(map(tuple, found.collect())) == wanted
    assert centroids.tolist() == ends


def test_few_vectors_or_none(spark):
    found, centroids = centroid_clusters(spark.createDataFrame([], SCHEMA), width=4)
    assert found.count() == 0 and len(centroids) == 0
    found, centroids = centroid_clusters(spark.createDataFrame([(1, [0.0, 1.0], None, None), (2, [1e300, 0.0], None, None)], SCHEMA), width=2)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] and centroids.tolist() == [[0, 64]]


def test_tree_finds_the_nearest_centroid_and_settles_ties():
    r = np.random.default_rng(4)
    for size, spread in ((1, 5), (2, 5), (40, 3), (200, 1000), (200, 1 << 27)):
        centroids = r.integers(-spread, spread, (size, 5))
        points = np.concatenate([r.integers(-spread, spread, (500, 5)), centroids])
        apart = ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        best, least = VantageTree(centroids).nearest(points)
        assert (best == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()
