"""Descriptive statistics as single-pass aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_bin(x, lo, width, bins: int):
    """Bin 1..bins of x for edges lo + (b-1)*width, last bin closed.

    The first guess floor((x - lo) / width) + 1 is moved by one when float
    rounding puts x on the wrong side of an edge computed the same way as
    the reported edges.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / width).cast("int") + F.lit(1), F.lit(1)), F.lit(bins))
    lower = lo + (guess - F.lit(1)) * width
    upper = lo + guess * width
    down = (x < lower) & (guess > F.lit(1))
    up = (x >= upper) & (guess < F.lit(bins))
    return F.when(down, guess - 1).when(up, guess + 1).otherwise(guess)


def equal_width_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max of ``col``, empty bins included.

    A constant column uses lo - 0.5 to hi + 0.5. The edges are two scalar
    subqueries; the bins are a table of ``bins`` rows.
    """
    stats = df.agg(F.min(col).alias("lo0"), F.max(col).alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    edges = stats.select(F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                         F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    lo = edges.select("lo").scalar()
    hi = edges.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    counts = (df.where(F.col(col).isNotNull())
                .select(equal_width_bin(F.col(col), lo, width, bins).alias("bin"))
                .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    table = grid.join(counts, "bin", "left")
    return table.select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                        (lo + F.col("bin") * width).alias("upper"),
                        F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: name, type and non-null count, with the row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = counts.select(
        F.col("_n").alias("n_rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                                     F.col(c).alias("non_null")) for c in df.columns])).alias("_c"))
    return stacked.select("_c.column_name", "_c.data_type", "_c.non_null", "n_rows")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count per non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def pair_list(cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
