"""Exact banded nearest-neighbour distances and NearMiss-1, checked against brute force."""

import os

import numpy as np
import pytest

from tidecast.operators.neighbours import nearest_mean_distance, nearmiss_undersample


def _brute_mean(query, points, k):
    d = np.sort(np.sqrt(((points - query) ** 2).sum(axis=1)))
    return d[:min(k, len(d))].mean()


def _rows(rng, n, dim, hot_share=0.0, hot=None):
    out = []
    for i in range(n):
        if hot is not None and rng.random() < hot_share:
            out.append(list(hot))
        else:
            out.append([int(x) for x in rng.integers(0, 50, dim)])
    return out


@pytest.mark.parametrize("band_size,group_size", [(4, 3), (1024, 2048), (2, 1)])
def test_nearest_mean_matches_brute_force(spark, band_size, group_size):
    rng = np.random.default_rng(3)
    dim = 6
    hot = [0] * dim
    points = _rows(rng, 60, dim, hot_share=0.35, hot=hot)  # a third of the points are one vector
    points += [points[5]] * 3  # exact repeats
    queries = _rows(rng, 80, dim, hot_share=0.3, hot=hot)
    queries.append([None, 1, 2, 3, 4, 5])  # a missing entry counts as 0
    qdf = spark.createDataFrame([(f"q{i:03d}", v) for i, v in enumerate(queries)], "key string, vec array<int>")
    pdf = spark.createDataFrame([(v,) for v in points], "vec array<int>")
    got = {r.key: r.nearest_mean for r in nearest_mean_distance(
        qdf, pdf, "key", "vec", k=3, band_size=band_size, group_size=group_size).collect()}
    P = np.array(points, dtype=float)
    assert len(got) == len(queries)
    for i, v in enumerate(queries):
        q = np.array([0.0 if x is None else x for x in v])
        assert got[f"q{i:03d}"] == pytest.approx(_brute_mean(q, P, 3), rel=1e-12, abs=1e-12)


def test_groups_meet_across_shuffle_partitions(spark):
    """Both sides of each co-group must land in the same shuffle partition.

    With partition coalescing off, the shuffles keep all their partitions
    (as on a cluster), so a key typed differently on the two sides would
    leave queries without neighbours.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rng = np.random.default_rng(5)
        points = _rows(rng, 120, 5)
        queries = _rows(rng, 150, 5)
        qdf = spark.createDataFrame([(f"q{i:03d}", v) for i, v in enumerate(queries)], "key string, vec array<int>")
        pdf = spark.createDataFrame([(v,) for v in points], "vec array<int>")
        got = {r.key: r.nearest_mean for r in nearest_mean_distance(
            qdf, pdf, "key", "vec", k=3, band_size=16, group_size=8).collect()}
    finally:
        spark.conf.set(key, before)
    P = np.array(points, dtype=float)
    for i, v in enumerate(queries):
        assert got[f"q{i:03d}"] == pytest.approx(_brute_mean(np.array(v, dtype=float), P, 3), rel=1e-12)


def test_fewer_points_than_k_and_no_points(spark):
    qdf = spark.createDataFrame([("a", [0, 0]), ("b", [3, 4])], "key string, vec array<int>")
    two = spark.createDataFrame([([0, 0],), ([6, 8],)], "vec array<int>")
    got = {r.key: r.nearest_mean for r in nearest_mean_distance(qdf, two, "key", "vec", k=3).collect()}
    assert got == {"a": pytest.approx(5.0), "b": pytest.approx(5.0)}
    none = spark.createDataFrame([], "vec array<int>")
    assert all(r.nearest_mean is None for r in nearest_mean_distance(qdf, none, "key", "vec").collect())


def _brute_nearmiss(rows, k):
    """rows: (key, label, vector); returns {key: mean or None} of the kept rows."""
    labelled = [r for r in rows if r[1] is not None]
    classes = sorted({r[1] for r in labelled})
    counts = {c: sum(1 for r in labelled if r[1] == c) for c in classes}
    minority = min(classes, key=lambda c: (counts[c], c))
    M = np.array([r[2] for r in labelled if r[1] == minority], dtype=float)
    kept = {r[0]: None for r in labelled if r[1] == minority}
    for c in classes:
        if c == minority:
            continue
        scored = sorted(((_brute_mean(np.array(r[2], dtype=float), M, k), r[0]) for r in labelled if r[1] == c))
        kept.update({key: mean for mean, key in scored[:counts[minority]]})
    return kept


def test_nearmiss_keeps_the_nearest_majority_rows(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(90):
        label = None if i % 17 == 0 else int(rng.random() < 0.3)
        rows.append((f"r{i:03d}", label, [int(x) for x in rng.integers(0, 9, 4)]))
    rows += [("dup-a", 0, [1, 1, 1, 1]), ("dup-b", 0, [1, 1, 1, 1])]  # equal distances: ties go by key
    df = spark.createDataFrame(rows, "key string, label int, vec array<int>")
    got = {r.key: r.nearest_mean for r in nearmiss_undersample(df, "key", "vec", "label", k=3).collect()}
    want = _brute_nearmiss(rows, 3)
    assert set(got) == set(want)
    for key, mean in want.items():
        assert (got[key] is None) == (mean is None)
        if mean is not None:
            assert got[key] == pytest.approx(mean, rel=1e-12)


def test_nearmiss_with_one_class_keeps_everything(spark):
    df = spark.createDataFrame([("a", 1, [1]), ("b", 1, [2]), ("c", None, [3])], "key string, label int, vec array<int>")
    assert sorted(r.key for r in nearmiss_undersample(df, "key", "vec", "label").collect()) == ["a", "b"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_undersample_job_matches_brute_force(spark, folder):
    from tidecast.operators import corpus as C
    from tidecast.plans.context import context
    from tidecast.plans.news import token_table
    from tidecast.plans.sentiment import undersample_nearmiss
    from pyspark.sql import functions as F

    location = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = undersample_nearmiss(spark, location).collect()
    tokens = token_table(context(spark, location)).where((F.col("part") == "train") & F.col("polarity").isNotNull())
    fit = C.shuffled_split(tokens, seed=1).where(F.col("role") == "fit").select("news_url", "polarity", "tokens")
    rows = [(r.news_url, r.polarity, list(r.tokens)) for r in fit.collect()]
    want = _brute_nearmiss(rows, 3)
    counts = {}
    for r in got:
        counts[r.polarity] = counts.get(r.polarity, 0) + 1
    assert len(set(counts.values())) == 1
    assert {r.news_url for r in got} == set(want)
    for r in got:
        if want[r.news_url] is None:
            assert r.nearest_mean is None
        else:
            assert r.nearest_mean == pytest.approx(want[r.news_url], rel=1e-9)
