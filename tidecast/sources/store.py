"""Stage tables: write a DataFrame once, read it back, or rebuild on demand.

Writing a stage and reading it back also cuts the lineage, so a lost executor
only recomputes from the last written stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing complete is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stage(spark: SparkSession, path: str, df: DataFrame,
          partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def refresh_or_load(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                    refresh: bool = False, partition_by: list[str] | None = None) -> DataFrame:
    """Return the saved table at ``path``; build and save it when absent or asked to."""
    if not refresh:
        stored = read_stored(spark, path)
        if stored is not None:
            return stored
    return stage(spark, path, build(), partition_by)
