"""Clusters compared with k-means that measures every distance in Python's integers."""

from hashlib import sha256
from math import floor

import numpy as np

from variantframe.llm.centroids import cluster_vectors

NAN, INF = float("nan"), float("inf")


def clusters_by_definition(rows, clusters, rounds):
    points = [(i, [floor(1024 * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: (sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))[:clusters]
    centroids = [p for _, p in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, p in points:
            groups[nearest(p)[1]].append(p)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    return sorted((i, k, d) for i, (d, k) in ((i, nearest(p)) for i, p in points)), centroids


def test_clusters_are_those_of_the_definition(spark):
    random = np.random.default_rng(7)
    rows = [(i, random.normal(i % 5, 0.4, 3).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)] + [(1, rows[1][1])]  # copies, and a repeated row
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]), (903, [NAN, 0.0, 0.0]), (904, [0.0, -INF, 0.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    for rounds in (0, 6):
        found, centroids = cluster_vectors(table.repartition(5), clusters=7, rounds=rounds, dimensions=3)
        expected = clusters_by_definition(rows, 7, rounds)
        assert (sorted(map(tuple, found.collect())), centroids.tolist()) == expected


def test_few_and_extreme_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(table, dimensions=2)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    assert cluster_vectors(table.where("false"), dimensions=2)[0].count() == 0
