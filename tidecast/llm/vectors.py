"""Nearest neighbours by multi-index hashing of binary codes.

A rotation learnt on a bounded sample turns vectors into 64-bit codes whose
Hamming distance follows their angle. Rows are dealt into blocks of bounded
size; each block indexes its codes by every part of a code. Two codes within
Hamming radius r of each other agree in some part up to r / parts bits, so
probing the near values of each part finds every code within the radius. The
codes found are reranked by the distance of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS, PARTS = 64, 8
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 4_096
SAMPLE = 8_192  # vectors on which the rotation and the radius are learnt
COVERED = 98  # percent of the sample's neighbours that lie within the radius
_VALUES = np.arange(256, dtype=np.uint8)


class Coder:
    """Iterative quantisation: principal directions, rotated so that signs lose little."""

    def __init__(self, sample: np.ndarray, k: int, rounds: int = 30):
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        _, directions = np.linalg.eigh(centred.T @ centred)
        # fewer dimensions than bits: the missing bits stay 0 for all
        projected = centred @ (basis := directions[:, ::-1][:, :BITS])
        rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(basis.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
            rotation = (left @ right).T
        self.rotation = basis @ rotation
        self.radius = self._learn_radius(sample, k)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of eight bytes."""
        bits = np.zeros((len(vectors), BITS), dtype=bool)
        bits[:, :self.rotation.shape[1]] = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1)

    def _learn_radius(self, sample: np.ndarray, k: int) -> int:
        queries = sample[:512]
        distance = (sample**2).sum(axis=1) - 2 * queries @ sample.T
        distance[np.arange(len(queries)), np.arange(len(queries))] = np.inf
        near = np.argsort(distance, axis=1)[:, :k]
        codes = self.codes(sample)
        apart = np.bitwise_count(codes[near] ^ codes[:len(queries), None]).sum(axis=2)
        return int(np.percentile(apart, COVERED))


class CodeIndex:
    """Codes of one block, listed by the value of each part."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[self.order[:, j], j], np.arange(257)) for j in range(PARTS)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        most, extra = divmod(radius, PARTS)
        hit = np.zeros(len(self.codes), dtype=bool)
        for j in range(PARTS):
            # if every part exceeded its share, the parts' sum would exceed the radius
            share = most if j <= extra else most - 1
            for value in _VALUES[np.bitwise_count(_VALUES ^ code[j]) <= share] if share >= 0 else ():
                hit[self.order[self.starts[j][value]:self.starts[j][int(value) + 1], j]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def _usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; all embeddings have one
    length. ``score`` is the Euclidean distance in double precision; ties go to
    the smaller id. Where a radius holds fewer than ``k`` vectors of a block it
    grows, so a query gets ``k`` rows if there are as many. Rows with the
    query's id are not its neighbours. Vectors that are null, zero or not
    finite, or have no id, take no part; rows of one id count each.
    """
    clean = lambda df: df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    vectors, queries = clean(vectors), clean(queries)
    schema = "query_id long, rank int, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["embedding"]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema)
    coder = Coder(np.array(sample.to_pylist(), dtype=np.float64), k)
    blocks = -(-vectors.count() // BLOCK_ROWS)
    query_blocks = max(-(-queries.count() // BLOCK_QUERIES), 1)
    dealt = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(n))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(rows) and len(asked):
            matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1).astype(np.float64)
            ids, points = rows["vec_id"].to_numpy(), matrix(rows)
            index, wanted = CodeIndex(coder.codes(points)), matrix(asked)
            for query, point, code in zip(asked["vec_id"].to_numpy(), wanted, coder.codes(wanted)):
                radius, enough = coder.radius, min(k, int((ids != query).sum()))
                while True:
                    near = index.within(code, radius)
                    near = near[ids[near] != query]
                    if len(near) >= enough:
                        break
                    radius += PARTS // 2
                score = np.sqrt(((points[near] - point)**2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                out += [(query, i, s) for i, s in zip(ids[near[best]], score[best])]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = (dealt(vectors, "rows", blocks, "asked", query_blocks).groupBy("rows", "asked")
             .cogroup(dealt(queries, "asked", query_blocks, "rows", blocks).groupBy("rows", "asked"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
