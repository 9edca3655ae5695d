"""Shared runner for the log-backed streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def start_log_stream(spark: SparkSession, source: str, schema: StructType, log: str, checkpoint: str,
                     prepare: Callable[[DataFrame], DataFrame], files_per_batch: int = 4,
                     available_now: bool = True) -> StreamingQuery:
    """Stream Parquet files from ``source`` into ``log`` through ``prepare``.

    ``available_now`` processes what has landed, in batches of
    ``files_per_batch`` files, then stops; otherwise the query keeps running.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{log}/epoch={epoch}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_log(spark: SparkSession, log: str, schema: StructType, after: int | None = None) -> DataFrame:
    """Rows logged so far, only epochs above ``after`` when given (pruned by the epoch folder)."""
    try:
        rows = spark.read.parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if after is not None:
        rows = rows.where(F.col("epoch") > F.lit(after))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def latest_snapshot(spark: SparkSession, root: str, schema: StructType) -> tuple[int | None, DataFrame | None]:
    """(last epoch folded in, rows) of the newest compaction snapshot, or (None, None)."""
    try:
        marks = spark.read.parquet(f"{root}/snapshot_marks")
    except AnalysisException:
        return None, None
    upto = marks.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    rows = spark.read.parquet(f"{root}/snapshots/upto={upto}")
    return upto, rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact_log(spark: SparkSession, root: str, log: str, schema: StructType,
                reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold the snapshot and every logged epoch into a new snapshot of winners.

    ``reduce`` keeps the rows that decide the result (one winner per key).
    The snapshot is written before its mark, so a reader sees either the old
    snapshot with its newer epochs or the new one; later results read the
    snapshot plus only the epochs after it.
    """
    upto, base = latest_snapshot(spark, root, schema)
    try:
        epochs = spark.read.parquet(log).where(F.col("epoch") > F.lit(-1 if upto is None else upto))
    except AnalysisException:
        return upto
    last = epochs.agg(F.max("epoch")).first()[0]
    if last is None:
        return upto
    fresh = epochs.where(F.col("epoch") <= F.lit(last)).select(*[F.col(f.name).cast(f.dataType)
                                                                 for f in schema.fields])
    rows = fresh if base is None else base.unionByName(fresh)
    reduce(rows).write.mode("overwrite").parquet(f"{root}/snapshots/upto={last}")
    spark.createDataFrame([(int(last),)], "upto long").write.mode("append").parquet(f"{root}/snapshot_marks")
    return int(last)
