"""Exact k-nearest-neighbour distances between two row sets, without pairing all rows.

``nearest_mean_distance(queries, points, ...)`` gives every query row the mean
Euclidean distance to its ``k`` nearest point rows. It is exact and works in
two passes over bands of a one-dimensional projection:

1. A unit direction ``u`` (the first principal component of a bounded
   sample of the points) projects every row to ``t = u . x``. Because the
   projection is 1-Lipschitz, ``|t_q - t_p| <= ||q - p||``.
2. The points are cut into bands of about ``band_size`` rows by quantiles of
   ``t``; neighbouring bands are merged until each holds at least ``k``
   points.
3. First pass: each query meets the points of the band its own ``t`` falls
   in. The ``k``-th smallest distance found there, ``r``, bounds its true
   ``k``-th neighbour distance from above. The pass is checkpointed, since
   both the radius and the final merge read it.
4. Second pass: a point outside ``[t_q - r, t_q + r]`` is farther than ``r``
   and cannot change the ``k`` smallest distances, so each query meets only
   the other bands that overlap that interval.

Identical vectors are collapsed first (a digest of the vector is the key):
points keep their multiplicity, and each distinct query vector is solved
once and joined back to every query row that carries it. A vector shared by
a third of all rows is then one row with a count, not a hot group.

Each pass is a co-grouped pandas function on (band, slice, chunk): a band's
queries are cut into slices of at most ``group_size`` and its points into
chunks of at most about ``band_size``; every slice meets every chunk of its
band. No group grows with the data, however many rows crowd into one band.
Distances are computed as dense NumPy blocks inside each group. Nothing is
capped: every point that could be among a query's ``k`` nearest is
compared. How much pruning the second pass achieves depends on how well one
direction spreads the data; in the worst case every band is visited, which
is still exact.

For integer-valued vectors (such as token ids) the squared distances are
exact, because every intermediate value is an integer below 2**53.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.session import checkpoint_root

# Each query row is copied to every band it may find neighbours in, and each
# band's points to every slice of its queries, so copies grow as
# n_queries * n_points * (1 / BAND_SIZE + 1 / GROUP_SIZE) when pruning is
# weak. Large bands keep that small; NumPy blocks of BLOCK queries keep a
# group's distance matrix small (BLOCK x BAND_SIZE doubles).
BAND_SIZE = 4096
GROUP_SIZE = 4096
# rows of the sample the projection direction is fitted on
DIRECTION_SAMPLE = 100_000
# queries per NumPy block inside a group, to bound the block's memory
BLOCK = 256
SEED = 7


def _vector(col: str) -> Column:
    return F.transform(F.col(col), lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))


def _direction(points: DataFrame, vec: str, n_points: int) -> list[float]:
    """A unit vector along the points' first principal component (any unit vector is valid)."""
    fraction = min(1.0, DIRECTION_SAMPLE / max(n_points, 1))
    sample = points.sample(fraction, SEED) if fraction < 1.0 else points
    model = PCA(k=1, inputCol="_v", outputCol="_pc").fit(sample.select(array_to_vector(vec).alias("_v")))
    u = np.asarray(model.pc.toArray()[:, 0], dtype=float)
    norm = float(np.linalg.norm(u))
    if not np.isfinite(norm) or norm == 0.0:
        u = np.zeros(len(u))
        u[0], norm = 1.0, 1.0
    return (u / norm).tolist()


def _project(vec: str, u: list[float]) -> Column:
    weights = F.array(*[F.lit(float(w)) for w in u])
    products = F.zip_with(F.col(vec), weights, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _bucket(df: DataFrame, splits: list[float], inputs: list[str], outputs: list[str]) -> DataFrame:
    """Band index of each input column: the number of inner splits at or below the value."""
    if len(splits) == 2:
        return df.select("*", *[F.lit(0.0).alias(o) for o in outputs])
    bucketizer = Bucketizer(splitsArray=[splits] * len(inputs), inputCols=inputs, outputCols=outputs)
    return bucketizer.transform(df)


def _band_splits(points: DataFrame, n_points: int, k: int, band_size: int) -> list[float]:
    """Split values of the bands over ``t``: quantile cuts of the distinct points,
    merged until every band holds at least ``k`` points counted with multiplicity."""
    n_bands = max(1, math.ceil(n_points / band_size))
    if n_bands == 1:
        return [-math.inf, math.inf]
    cuts = points.approxQuantile("_t", [i / n_bands for i in range(1, n_bands)], 1.0 / (4 * n_bands))
    inner = sorted(set(c for c in cuts if c is not None and math.isfinite(c)))
    splits = [-math.inf] + inner + [math.inf]
    counted = _bucket(points.select("_t", "_c"), splits, ["_t"], ["_b"])
    # one row per band: bounded by the band count
    sizes = {int(r["_b"]): int(r["n"]) for r in counted.groupBy("_b").agg(F.sum("_c").alias("n")).collect()}
    merged, run = [-math.inf], 0
    for b in range(len(splits) - 1):
        run += sizes.get(b, 0)
        if run >= max(k, 1) and b < len(splits) - 2:
            merged.append(splits[b + 1])
            run = 0
    if run < k and len(merged) > 1:
        merged.pop()  # the last band is too small: fold it into the one before
    return merged + [math.inf]


def _nearest_in_groups(k: int):
    """Co-grouped function: per query, the up to k nearest distinct points as (distance, count)."""

    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"_qk": pd.Series([], dtype=object), "_d": pd.Series([], dtype=float),
                              "_c": pd.Series([], dtype="int64")})
        if queries.empty or points.empty:
            return empty
        P = np.stack(points["_v"].to_numpy()).astype(float)
        counts = points["_c"].to_numpy(dtype="int64")
        p2 = np.einsum("ij,ij->i", P, P)
        m = min(k, len(P))
        frames = []
        for start in range(0, len(queries), BLOCK):
            block = queries.iloc[start:start + BLOCK]
            Q = np.stack(block["_v"].to_numpy()).astype(float)
            sq = np.einsum("ij,ij->i", Q, Q)[:, None] + p2[None, :] - 2.0 * (Q @ P.T)
            sq = np.maximum(sq, 0.0)
            # every point has count >= 1, so the k nearest rows lie among the k nearest distinct points
            idx = np.argpartition(sq, m - 1, axis=1)[:, :m] if m < len(P) else \
                np.broadcast_to(np.arange(len(P)), (len(Q), len(P)))
            near = np.take_along_axis(sq, idx, axis=1)
            frames.append(pd.DataFrame({"_qk": np.repeat(block["_qk"].to_numpy(), m),
                                        "_d": np.sqrt(near).ravel(),
                                        "_c": np.minimum(counts[idx], k).ravel()}))
        return pd.concat(frames, ignore_index=True)

    return run


NEAR_SCHEMA = T.StructType([T.StructField("_qk", T.StringType()), T.StructField("_d", T.DoubleType()),
                            T.StructField("_c", T.LongType())])


def _pass(queries: DataFrame, points: DataFrame, k: int, group_size: int, band_size: int) -> DataFrame:
    """Nearest distances from queries (_qk, _band, _v) to the points (_pk, _band, _v, _c) of that band."""
    q_slices = queries.groupBy("_band").agg(F.ceil(F.count(F.lit(1)) / F.lit(group_size)).cast("int").alias("_qs"))
    p_chunks = points.groupBy("_band").agg(F.ceil(F.count(F.lit(1)) / F.lit(band_size)).cast("int").alias("_pc"))
    layout = q_slices.join(p_chunks, "_band")  # one row per band
    # The grouping keys must have the same types on both sides: the two sides
    # are hash-partitioned separately, and an INT and a LONG of equal value
    # hash to different partitions.
    q = (queries.join(layout, "_band")
                .withColumn("_slice", F.pmod(F.xxhash64("_qk"), F.col("_qs")).cast("int"))
                .select("_qk", "_v", "_band", "_slice",
                        F.explode(F.sequence(F.lit(0), F.col("_pc") - 1)).alias("_chunk")))
    p = (points.join(layout, "_band")
               .withColumn("_chunk", F.pmod(F.xxhash64("_pk"), F.col("_pc")).cast("int"))
               .select("_v", "_c", "_band", "_chunk",
                       F.explode(F.sequence(F.lit(0), F.col("_qs") - 1)).alias("_slice")))
    return (q.groupBy("_band", "_slice", "_chunk")
             .cogroup(p.groupBy("_band", "_slice", "_chunk"))
             .applyInPandas(_nearest_in_groups(k), NEAR_SCHEMA))


def _digest(vec: str) -> Column:
    return F.sha2(F.array_join(F.transform(F.col(vec), lambda x: x.cast("string")), ","), 256)


def _k_smallest(k: int) -> Column:
    """Sorted k smallest distances of a query from its collected (distance, count) pairs."""
    expanded = F.flatten(F.transform(F.col("_pairs"), lambda p: F.array_repeat(p["_d"], p["_c"].cast("int"))))
    return F.slice(F.array_sort(expanded), 1, k)


def nearest_mean_distance(queries: DataFrame, points: DataFrame, key: str, vector: str, k: int = 3,
                          band_size: int = BAND_SIZE, group_size: int = GROUP_SIZE,
                          out: str = "nearest_mean") -> DataFrame:
    """Add ``out`` to ``queries``: mean distance to its ``min(k, #points)`` nearest ``points``.

    ``vector`` names an array column of equal length in both inputs (nulls
    count as 0; NaN is not a valid coordinate); ``key`` must be unique
    among the queries. Every point row
    counts, repeated vectors included. With no points, ``out`` is null.
    """
    spark = queries.sparkSession
    keyed = queries.withColumn("_qv", _vector(vector)).withColumn("_qk", _digest("_qv"))
    distinct_q = keyed.groupBy("_qk").agg(F.first("_qv").alias("_v"))
    checkpoint_root(spark)
    # several passes read the distinct points: write them once
    pts = (points.select(_vector(vector).alias("_v")).withColumn("_pk", _digest("_v"))
                 .groupBy("_pk").agg(F.first("_v").alias("_v"), F.count(F.lit(1)).alias("_c"))
                 .checkpoint(eager=True))
    totals = pts.agg(F.count(F.lit(1)).alias("distinct"), F.sum("_c").alias("rows")).first()
    n_points = int(totals["rows"] or 0)
    if n_points == 0:
        return queries.withColumn(out, F.lit(None).cast("double"))
    k = min(k, n_points)
    u = _direction(pts, "_v", int(totals["distinct"]))
    pts = pts.withColumn("_t", _project("_v", u))
    splits = _band_splits(pts, int(totals["distinct"]), k, band_size)
    banded = _bucket(pts, splits, ["_t"], ["_b"]).select("_pk", F.col("_b").cast("int").alias("_band"), "_v", "_c")
    qs = distinct_q.withColumn("_t", _project("_v", u))
    # both passes read the distinct queries: write them once
    qs = _bucket(qs, splits, ["_t"], ["_b"]).withColumn("_band", F.col("_b").cast("int")).drop("_b") \
        .checkpoint(eager=True)

    # the first pass feeds both the radius and the final merge: checkpoint it
    # (into the shared checkpoint folder) so its groups are computed once
    first = _pass(qs, banded, k, group_size, band_size).checkpoint(eager=True)
    radius = first.groupBy("_qk").agg(F.collect_list(F.struct("_d", "_c")).alias("_pairs")) \
                  .select("_qk", F.element_at(_k_smallest(k), k).alias("_r"))
    # bands other than the home band that overlap [t - r, t + r]
    reach = (qs.join(radius, "_qk")
               .withColumn("_lo_t", F.col("_t") - F.col("_r"))
               .withColumn("_hi_t", F.col("_t") + F.col("_r")))
    reach = _bucket(reach, splits, ["_lo_t", "_hi_t"], ["_lo", "_hi"])
    others = (reach.select("_qk", "_v", "_band", F.explode(F.sequence(
                  F.col("_lo").cast("int"), F.col("_hi").cast("int"))).alias("_other"))
                   .where(F.col("_other") != F.col("_band"))
                   .select("_qk", "_v", F.col("_other").alias("_band")))
    second = _pass(others, banded, k, group_size, band_size)

    nearest = first.unionByName(second).groupBy("_qk").agg(
        F.collect_list(F.struct("_d", "_c")).alias("_pairs")).select("_qk", _k_smallest(k).alias("_near"))
    mean = F.aggregate("_near", F.lit(0.0), lambda acc, x: acc + x) / F.size("_near")
    return keyed.join(nearest.select("_qk", mean.alias(out)), "_qk", "left").drop("_qk", "_qv")


# labels are classes of a classifier: a handful of values
MAX_CLASSES = 1000


def nearmiss_undersample(df: DataFrame, key: str, vector: str, label: str, k: int = 3,
                         out: str = "nearest_mean") -> DataFrame:
    """NearMiss-1 under-sampling: every class shrinks to the size of the smallest one.

    Rows of the smallest class (ties: the smallest label) are all kept. Every
    other class keeps the rows whose mean distance to their ``k`` nearest
    rows of the smallest class is lowest (ties by ``key``), as many as the
    smallest class has. ``out`` holds that mean distance (null on the
    smallest class). Rows with a null label are not part of any class and
    are left out. With one class there is nothing to balance and every row
    is kept.
    """
    from tidecast.operators.ordering import global_position

    labelled = df.where(F.col(label).isNotNull())
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(MAX_CLASSES + 1).collect()
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    if len(sizes) <= 1:
        return labelled.withColumn(out, F.lit(None).cast("double"))
    smallest = min(sizes, key=lambda r: (r["n"], r[label]))
    minority_label, n_min = smallest[label], int(smallest["n"])
    minority = labelled.where(F.col(label) == F.lit(minority_label))
    kept = [minority.withColumn(out, F.lit(None).cast("double"))]
    for row in sorted(sizes, key=lambda r: r[label]):
        if row[label] == minority_label:
            continue
        others = labelled.where(F.col(label) == F.lit(row[label]))
        # ranking takes three passes over the scores (count, sample, number):
        # write them once rather than search for neighbours three times
        scored = nearest_mean_distance(others, minority, key, vector, k=k, out=out).checkpoint(eager=True)
        # the smallest class is not empty, so every mean is set
        ranked = global_position(scored, [F.col(out), F.col(key)], out="_rank")
        kept.append(ranked.where(F.col("_rank") <= n_min).drop("_rank"))
    result = kept[0]
    for part in kept[1:]:
        result = result.unionByName(part)
    return result
