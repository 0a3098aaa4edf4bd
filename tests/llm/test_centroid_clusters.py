"""Clusters against a plain k-means in whole numbers."""

import hashlib
import math

import numpy as np

from cohortkit.llm import centroid_clusters


def plain_k_means(vectors, clusters, rounds):
    """(cluster, distance) by vec_id, and the centroids."""
    units = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    first = sorted(units, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [units[i] for i in first]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(u, c, strict=True)), n) for n, c in enumerate(centroids)) for i, u in units.items()}
        if turn == rounds:
            return {i: (n, d) for i, (d, n) in found.items()}, centroids
        for n in range(len(centroids)):
            members = [units[i] for i, (_, m) in found.items() if m == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members, strict=True)]


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    vectors = [(i, (centres[i % 6] + 0.5 * rng.normal(size=12)).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)]
    odd = [(500, None), (501, [1.0] * 11), (502, [float("nan")] * 12), (503, []), (504, [None] * 12), (505, [float("inf")] * 12)]
    rows = spark.createDataFrame([(*v, 0, [1]) for v in vectors + odd], "vec_id long, embedding array<double>, cluster int, units array<int>")
    for clusters, rounds in ((8, 10), (5, 1), (1, 2)):
        found, centroids = centroid_clusters.cluster_vectors(rows.repartition(7), 12, clusters, rounds)
        expected, expected_centroids = plain_k_means(vectors, clusters, rounds)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
        assert centroids.tolist() == expected_centroids


def test_bounds_rule_out_centroids_but_never_the_nearest():
    rng = np.random.default_rng(6)
    centres = rng.integers(-5000, 5000, (8, 64))
    vectors = np.concatenate([c + rng.integers(-300, 300, (50, 64)) for c in centres] + [centres, centres])
    simplex = centroid_clusters.span_simplex(centres)
    open_ = centroid_clusters.possible(simplex.apexes(vectors), simplex.apexes(centres))
    squares = np.stack([centroid_clusters.squared_distances(vectors, c) for c in centres], 1)
    assert open_[np.arange(len(vectors)), squares.argmin(1)].all()
    assert open_.sum() < 2 * len(vectors)


def test_few_and_equal_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, centroids = centroid_clusters.cluster_vectors(rows, 2)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == ["(1, 0, 0)", "(1, 0, 0)", "(None, 0, 0)"]
    assert centroids.tolist() == [[1024, 2048]] * 3
    found, centroids = centroid_clusters.cluster_vectors(rows.limit(0), 2)
    assert found.collect() == [] and len(centroids) == 0
