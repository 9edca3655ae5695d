"""Per-asset daily metric means kept current while feed rows stream in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.dates import utc_day
from tidecast.operators.feeds import clean_readings
from tidecast.sources.tables import SCHEMAS
from tidecast.streaming.common import compact_log, latest_snapshot, read_log, start_log_stream

LOG_SCHEMA = T.StructType([
    T.StructField("asset_id", T.LongType()), T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def winning_readings(log: DataFrame) -> DataFrame:
    """One row per reading: the latest delivery, then the larger value."""
    best = log.groupBy("asset_id", "metric", "ts").agg(
        F.max(F.struct(F.col("loaded_at"), F.col("value").isNotNull().alias("has_value"),
                       F.col("value"))).alias("_w"))
    return best.select("asset_id", "metric", "ts", F.col("_w.value").alias("value"),
                       F.col("_w.loaded_at").alias("loaded_at"))


def daily_means_from_log(log: DataFrame) -> DataFrame:
    """Winner per reading (latest loaded_at, then larger value), then mean and count per day."""
    dated = log.withColumn("date", utc_day("ts")).repartition("asset_id", "metric", "date")
    winners = dated.groupBy("asset_id", "metric", "date", "ts").agg(
        F.max(F.struct(F.col("loaded_at"), F.col("value").isNotNull().alias("has_value"),
                       F.col("value"))).alias("_w"))
    return winners.groupBy("asset_id", "metric", "date").agg(
        F.avg("_w.value").alias("value_mean"), F.count(F.lit(1)).alias("n_readings"))


class DailyMetricsStream:
    """Feed rows landing in ``source`` folded into daily means; state under ``root``."""

    def __init__(self, spark: SparkSession, source: str, root: str, metrics: Sequence[str]):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.log = f"{root.rstrip('/')}/log"
        self.checkpoint = f"{root.rstrip('/')}/checkpoint"
        self.metrics = list(metrics)

    def _prepare(self, batch: DataFrame) -> DataFrame:
        return clean_readings(batch, self.metrics).select(*LOG_SCHEMA.fieldNames())

    def start(self, available_now: bool = True, files_per_batch: int = 4):
        return start_log_stream(self.spark, self.source, SCHEMAS["feed_readings"], self.log,
                                self.checkpoint, self._prepare, files_per_batch, available_now)

    def run(self, files_per_batch: int = 4) -> DataFrame:
        """Process everything that has landed, then return the current daily means."""
        self.start(True, files_per_batch).awaitTermination()
        return self.result()

    def compact(self) -> int | None:
        """Fold the log into a snapshot of winning readings; later results read less."""
        return compact_log(self.spark, self.root, self.log, LOG_SCHEMA, winning_readings)

    def result(self) -> DataFrame:
        upto, base = latest_snapshot(self.spark, self.root, LOG_SCHEMA)
        rows = read_log(self.spark, self.log, LOG_SCHEMA, after=upto)
        if base is not None:
            rows = base.unionByName(rows)
        return daily_means_from_log(rows)
