"""Per-ticker daily positive share kept current while news pages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.operators.news import daily_sentiment, dedupe_articles, split_article_records
from tidecast.sources.tables import SCHEMAS
from tidecast.streaming.common import compact_log, latest_snapshot, read_log, start_log_stream

LOG_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("news_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("sentiment", T.StringType()),
])


def winning_records(log: DataFrame) -> DataFrame:
    """One record per ticker and link: from the latest fetched page, then larger page id, then earlier position."""
    best = log.groupBy("ticker", "news_url").agg(
        F.max(F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("pos")).alias("_npos"),
                       F.col("pos"), F.col("date"), F.col("sentiment"))).alias("_w"))
    return best.select("ticker", "news_url", *[F.col(f"_w.{c}").alias(c) for c in
                                               ("fetched_at", "page_id", "pos", "date", "sentiment")])


def sentiment_from_log(log: DataFrame) -> DataFrame:
    """One record per ticker and link (latest fetched page wins), then the daily share."""
    arts = dedupe_articles(log, keep=("date", "sentiment"))
    return daily_sentiment(arts)


class DailySentimentStream:
    """News pages landing in ``source`` folded into daily sentiment; state under ``root``."""

    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.log = f"{root.rstrip('/')}/log"
        self.checkpoint = f"{root.rstrip('/')}/checkpoint"

    @staticmethod
    def _prepare(batch: DataFrame) -> DataFrame:
        valid, _ = split_article_records(batch)
        return valid.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])

    def start(self, available_now: bool = True, files_per_batch: int = 4):
        return start_log_stream(self.spark, self.source, SCHEMAS["news_pages"], self.log,
                                self.checkpoint, self._prepare, files_per_batch, available_now)

    def run(self, files_per_batch: int = 4) -> DataFrame:
        self.start(True, files_per_batch).awaitTermination()
        return self.result()

    def compact(self) -> int | None:
        """Fold the log into a snapshot of winning records; later results read less."""
        return compact_log(self.spark, self.root, self.log, LOG_SCHEMA, winning_records)

    def result(self) -> DataFrame:
        upto, base = latest_snapshot(self.spark, self.root, LOG_SCHEMA)
        rows = read_log(self.spark, self.log, LOG_SCHEMA, after=upto)
        if base is not None:
            rows = base.unionByName(rows)
        return sentiment_from_log(rows)
