"""Centroid clustering against a plain k-means in whole numbers, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np

from repolens.llm.centroids import cluster_vectors, nearest, vantage_tree

ROWS = "vec_id long, embedding array<float>, cluster int"  # `cluster` clashes with a result's name


def plain_kmeans(vectors, k, rounds):
    """Centroids, and each vector's cluster and squared distance; `vectors` are (id, floats)."""
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(np.int64)
    order = sorted(range(len(vectors)), key=lambda i: (hashlib.sha256(f"2:{vectors[i][0]}".encode()).hexdigest(), list(whole[i])))
    centroids = whole[order[:k]].copy()
    for r in range(rounds + 1):
        away = np.stack([((whole - c) ** 2).sum(1) for c in centroids], 1)
        label = away.argmin(1)
        if r < rounds:
            for c in range(len(centroids)):
                if (label == c).any():
                    centroids[c] = whole[label == c].sum(0) // (label == c).sum()
    return centroids, label, away.min(1)


def test_clusters_equal_plain_kmeans(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(np.float32(x)) for x in draw.normal(size=8) + 3 * (i % 4)]) for i in range(400)]
    vectors += [(500 + i, vectors[0][1]) for i in range(200)] + [(1, vectors[1][1])]  # copies, and a repeated row
    odd = [None, [], [1.0] * 7, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i, v, 9) for i, v in vectors] + [(900 + i, v, 9) for i, v in enumerate(odd)]
    found = cluster_vectors(spark.createDataFrame(rows, ROWS).repartition(5), clusters=12, size=8)
    centroids, label, away = plain_kmeans(vectors, 12, 5)
    assert sorted(map(tuple, found.members.collect())) == sorted((i, int(c), int(a)) for (i, _), c, a in zip(vectors, label, away, strict=True))
    assert {r.cluster: r.centroid for r in found.centroids.collect()} == dict(enumerate(centroids.tolist()))


def test_equal_distances_go_to_the_smaller_number(spark):
    draw = np.random.default_rng(2)
    centroids = draw.integers(-3, 4, (60, 3))
    centroids[30:] = centroids[:30]  # every centroid occurs twice
    vectors = draw.integers(-4, 5, (500, 3))
    label, away = nearest(vectors, centroids, vantage_tree(centroids))
    plain = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert (label == plain.argmin(1)).all() and (away == plain.min(1)).all()


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.5], 0), (None, [0.5, -0.5], 0), (3, None, 0)], ROWS)
    found = cluster_vectors(rows, size=2)
    assert sorted((r.vec_id or 0, r.distance) for r in found.members.collect()) == [(0, 0), (1, 0)]
    assert found.centroids.count() == 2
    empty = cluster_vectors(rows.limit(0), size=2)
    assert empty.members.count() == empty.centroids.count() == 0
