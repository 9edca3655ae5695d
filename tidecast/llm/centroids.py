"""Cluster vectors around centroids in exact integer arithmetic.

Vectors are scaled to integers and put through the Walsh-Hadamard transform,
which keeps squared distances up to a factor of the length and gathers what
vectors have in common in few coefficients. A vector is compared with all
centroids on the coarsest coefficients first. The best of them is compared in
full, and its distance bounds the rest: a centroid whose coefficients so far are
already further away is dropped. Those left are compared on all coefficients.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import stored

LIMIT = 1 << 24  # integers below it keep all squared distances within 64 bits
SLICE_ROWS = 4096


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of integer rows whose length is a power of two; applied twice it multiplies by the length."""
    out, width = np.array(rows, dtype=np.int64), 1
    n, length = out.shape
    while width < length:
        pairs = out.reshape(n, length // (2 * width), 2, width)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, length)
        width *= 2
    return out


def coarse_to_fine(length: int) -> np.ndarray:
    """The coefficients' places by how often the signs of their pattern change."""
    signs = transform(np.eye(length, dtype=np.int64))
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, ties to the smaller number, and its squared distance.

    Both are coefficients in the order from coarse to fine.
    """
    length = points.shape[1]
    done = min(8, length)
    part = ((points[:, None, :done] - centroids[None, :, :done])**2).sum(axis=2)
    bound = ((points - centroids[part.argmin(axis=1)])**2).sum(axis=1)
    row, centroid = np.nonzero(part <= bound[:, None])
    total = part[row, centroid]
    while done < length:
        more = min(2 * done, length)
        total = total + ((points[row, done:more] - centroids[centroid, done:more])**2).sum(axis=1)
        open_ = total <= bound[row]
        row, centroid, total, done = row[open_], centroid[open_], total[open_], more
    order = np.lexsort((centroid, total, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return centroid[first], total[first] // length


def _usable(vector: Column, length: int) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == length) & ~bad


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    """Coefficients kept as bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32).reshape(-1, length).astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, steps: int = 5, seed: int = 2, scale: int = 256,
                    length: int = 64) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors of another length than
    ``length``, a power of two, null ones, and those with a null or non-finite
    component take no part. A component x counts as floor(``scale`` * x); the job
    stops if that reaches 2**24 in size, since distances might then leave 64 bits.

    The first centroids are the vectors with the smallest seeded hash of their
    id. Each step assigns every vector and moves every centroid to the floor of
    its vectors' mean; one without vectors stays. If there are fewer vectors than
    ``clusters``, each starts a cluster. Distances are squared, in scaled units.
    Rows of one id count each; rows without an id are clustered too, but start
    a cluster only if others are lacking. An empty table gives no rows.
    """
    spark, order = vectors.sparkSession, coarse_to_fine(length)

    def prepare(batches):
        for batch in batches:
            values = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
            whole = np.floor(scale * values)
            if np.abs(whole).max(initial=0) >= LIMIT:
                raise ValueError(f"a component of {np.abs(values).max()} is too large for exact distances")
            rows = transform(whole.astype(np.int64))[:, order].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "row"])

    kept = vectors.where(_usable(F.col("embedding"), length)).select(F.col("vec_id").cast("long"), "embedding")
    table = stored(kept.mapInArrow(prepare, "vec_id long, row binary"), "vector-coefficients")
    first = table.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "row").limit(clusters)
    centroids = _matrix(first.select("row").toArrow()["row"], length)
    back = np.argsort(order)
    plain = lambda rows: transform(rows[:, back]) // length

    def assigned(batch, centroids):
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            points = _matrix(part.column("row"), length)
            yield part, points, *nearest_centroids(points, centroids)

    def sums_of(centroids):
        def add_up(batches):
            counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), length), np.int64)
            for batch in batches:
                for _, points, cluster, _ in assigned(batch, centroids):
                    counts += np.bincount(cluster, minlength=len(centroids))
                    np.add.at(sums, cluster, points)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64()),
                                              pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
        return add_up

    for _ in range(steps if len(centroids) else 0):
        parts = table.select("row").mapInArrow(sums_of(centroids), "cluster int, n long, sums array<long>")
        moved = parts.select("cluster", "n", F.posexplode("sums").alias("at", "value")).groupBy("cluster", "at").agg(
            F.sum("n").alias("n"), F.sum("value").alias("value")).toArrow().to_pydict()  # a number for each centroid and component
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        sums[moved["cluster"], moved["at"]] = moved["value"]
        counts[moved["cluster"]] = moved["n"]
        means = plain(sums) // np.maximum(counts, 1)[:, None]
        centroids = np.where(counts[:, None] > 0, transform(means)[:, order], centroids)

    def place(batches):
        for batch in batches:
            for part, _, cluster, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                                 ["vec_id", "cluster", "distance"])

    placed = stored(table.mapInArrow(place, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda row: hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest()
    facts = [(i, inertia[i], sum(inertia.values()), digest(row)) for i, row in enumerate(plain(centroids)) if i in inertia]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(  # a row for each cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
