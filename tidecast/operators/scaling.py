"""Per-series min-max scaling fitted on training rows, and its inverse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_minmax(train: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per series: min and max of each column over its training rows."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    return train.groupBy(*keys).agg(*aggs)


def _range(c: str):
    span = F.col(f"{c}__max") - F.col(f"{c}__min")
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def apply_minmax(df: DataFrame, stats: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min), divisor 1 for a constant; series without statistics get null."""
    joined = df.join(stats, list(keys), "left")
    out = joined.select(*[((F.col(c) - F.col(f"{c}__min")) / _range(c)).alias(c) if c in cols else F.col(c)
                          for c in df.columns])
    return out


def invert_minmax(df: DataFrame, stats: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Map scaled columns back: x * (max - min) + min, with the statistics of ``cols[name]``."""
    joined = df.join(stats, list(keys), "left")
    return joined.select(*[(F.col(c) * _range(cols[c]) + F.col(f"{cols[c]}__min")).alias(c) if c in cols
                           else F.col(c) for c in df.columns])
