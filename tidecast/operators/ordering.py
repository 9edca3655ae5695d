"""Global positions without a single-task window.

A window with no partition key sorts everything in one task. Instead, the
sort key is sampled (a bounded number of keys reaches the driver), range
boundaries are taken from the sample, and each row's range is computed from
its own key, so a hot value spreads over several ranges whenever the key
has a tie-breaker. Rows are numbered within their range and shifted by the
sizes of the earlier ranges; the offsets table has one row per range, so
broadcasting it is bounded by the range count. Because a row's range
depends only on its key, recomputing a lost partition reproduces it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 20
SAMPLE_SEED = 17


def _range_of(key: Column, fields: list, bounds: list) -> Column:
    """Number of boundaries at or below ``key``: the 0-based range of the row.

    A balanced tree of comparisons (a binary search written as nested
    CASE WHEN), so a row takes about log2(ranges) comparisons, however many
    ranges a large cluster uses.
    """
    def literal(b):
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(b, fields)])

    def search(lo: int, hi: int) -> Column:
        # the answer lies in [lo, hi]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= literal(bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(bounds))


def global_position(df: DataFrame, order: Sequence[Column | str], out: str = "position",
                    ranges: int | None = None, total: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order`` over the whole table.

    ``order`` must be a total order (break ties with a unique column).
    ``total``, the row count of ``df`` when the caller has it, saves a count.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(cols)])
    keyed = df.withColumn("_key", key)
    if total is None:
        total = keyed.count()
    bounds: list = []
    if total > 0 and n > 1:
        fraction = min(1.0, SAMPLES_PER_RANGE * n / total)
        # the sample (about SAMPLES_PER_RANGE keys per range) is sorted by
        # Spark, so the boundaries follow Spark's ordering of nulls and NaN
        sample = [tuple(r._key) for r in
                  keyed.select("_key").sample(fraction, SAMPLE_SEED).orderBy("_key").collect()]
        step = len(sample) / n
        for i in range(1, n):
            j = int(i * step)
            if j < len(sample) and (not bounds or sample[j] != bounds[-1]):
                bounds.append(sample[j])
    fields = list(keyed.schema["_key"].dataType.fields)
    ranged = keyed.withColumn("_range", _range_of(F.col("_key"), fields, bounds))
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_range").orderBy("_key")).cast("long"))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
                 .withColumn(out, F.col("_offset") + F.col("_local"))
                 .drop("_range", "_local", "_offset", "_key"))
