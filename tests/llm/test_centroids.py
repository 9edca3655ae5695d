"""Clusters against a plain full search."""

import hashlib

import numpy as np

from tidecast.llm.centroids import cluster_vectors, nearest_centroids, transform

COLUMNS = "vec_id long, embedding array<float>, cluster string, row string"


def plain_clusters(ids, points, clusters, steps):
    whole = np.floor(256 * points.astype(np.float64)).astype(int)
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = whole[start]
    for step in range(steps + 1):
        distance = ((whole[:, None] - centroids[None])**2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step == steps:
            return nearest, distance.min(axis=1), centroids
        for c in set(nearest):
            members = whole[nearest == c]
            centroids[c] = members.sum(axis=0) // len(members)


def test_progressive_search_equals_full_search():
    rng = np.random.default_rng(1)
    points, centroids = rng.integers(-3, 4, (500, 16)), rng.integers(-3, 4, (12, 16))
    centroids[7] = centroids[3]  # a tie for every point
    distance = ((points[:, None] - centroids[None])**2).sum(axis=2)
    found, apart = nearest_centroids(transform(points), transform(centroids))
    assert found.tolist() == distance.argmin(axis=1).tolist() and apart.tolist() == distance.min(axis=1).tolist()


def test_clusters_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(9, 64))[rng.integers(0, 9, 700)] / 4 + rng.normal(size=(700, 64)) / 9).astype(np.float32)
    points[50:300] = points[50]  # one vector holds a third of all rows
    ids = [3 * i for i in range(700)]
    odd = [(1, None), (4, [1.0] * 63), (7, [None] + [1.0] * 63), (10, [float("nan")] * 64), (13, [float("inf")] * 64), (16, [])]
    table = spark.createDataFrame([(i, p, "x", "y") for i, p in [*zip(ids, points.tolist()), *odd]], COLUMNS).repartition(5)
    nearest, distance, centroids = plain_clusters(ids, points, 40, 5)
    rows = {r.vec_id: r for r in cluster_vectors(table).collect()}
    assert sorted(rows) == ids
    for i, c, d in zip(ids, nearest.tolist(), distance.tolist()):
        row = rows[i]
        assert (row.cluster, row.distance, row.inertia) == (c, d, distance.sum())
        assert row.cluster_inertia == distance[nearest == c].sum()
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i)] * 64, "x", "y") for i in (5, 6, 6)] + [(None, [5.0] * 64, "x", "y")], COLUMNS)
    rows = cluster_vectors(few).collect()
    assert len(rows) == 4 and {r.distance for r in rows} == {0}
    assert len({r.cluster for r in rows if r.vec_id == 6}) == 1
    assert cluster_vectors(few.limit(0)).count() == 0
