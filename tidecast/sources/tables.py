"""Declared schemas of the raw workload tables and a reader for them.

Every table is read with its schema declared, so a scan never infers types
and column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NEWS_RECORD = T.StructType([
    T.StructField("news_url", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("sentiment", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
])

HISTORY_ENTRY = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("val_accuracy", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "metric_defs": T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("is_price", T.BooleanType()),
    ]),
    "assets": T.StructType([
        T.StructField("asset_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]),
    "feed_readings": T.StructType([
        T.StructField("asset_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "news_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("range_from", T.DateType()),
        T.StructField("range_to", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("data", T.ArrayType(NEWS_RECORD)),
    ]),
    "article_html": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "trials": T.StructType([
        T.StructField("trial_id", T.LongType()),
        T.StructField("study", T.StringType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("task", T.StringType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("history", T.ArrayType(HISTORY_ENTRY)),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]),
    "forecasts": T.StructType([
        T.StructField("forecast_id", T.LongType()),
        T.StructField("trial_id", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("task", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "study_results": T.StructType([
        T.StructField("study", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("time_steps", T.IntegerType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("predicted_days", T.IntegerType()),
        T.StructField("mape", T.DoubleType()),
    ]),
}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<location>/<name>.parquet``."""
    path = f"{location.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Tables:
    """Lazy access to the raw tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.location, name)
