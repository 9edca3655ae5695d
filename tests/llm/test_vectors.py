"""Neighbour search against brute force."""

import numpy as np

from tidecast.llm import vectors
from tidecast.llm.vectors import CodeIndex, nearest_vectors


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (3000, 8), dtype=np.uint8)
    index = CodeIndex(codes)
    for radius in (0, 5, 13, 24, 27, 64):
        apart = np.bitwise_count(codes ^ codes[7]).sum(axis=1)
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 400)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(30, 16))[rng.integers(0, 30, 1000)] + rng.normal(size=(1000, 16)) / 2).astype(np.float32)
    points[100:160] = points[100]  # ties
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(2000, None, "x"), (2001, [0.0] * 16, "x"), (2002, [float("nan")] * 16, "x"), (2003, [None] + [1.0] * 15, "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 1000, 20))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((points.astype(float) - points[query].astype(float))**2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1000), distance))[:10]
        assert sorted(near) == list(range(1, 11))
        assert all(abs(distance[v] - s) < 1e-12 for v, s in near.values())
        assert [near[i] for i in range(1, 11)] == sorted(near.values(), key=lambda x: (x[1], x[0]))
        hits += len(set(best) & {v for v, _ in near.values()})
    assert hits >= 0.9 * 10 * len(found)
    assert [found[100][i][0] for i in range(1, 11)] == list(range(101, 111))


def test_small_and_empty_tables(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<float>")
    assert nearest_vectors(few, few.where("vec_id = 0")).count() == 3
    assert nearest_vectors(few.limit(0), few.limit(0)).count() == 0
