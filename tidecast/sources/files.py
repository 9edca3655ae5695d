"""File sources in the formats the providers deliver.

* Metric feeds: headerless CSV files under ``<folder>/feed_file=<name>/``, with
  the asset, metric, time, value and delivery time in each line.
* News API answers: JSON lines, each holding the API's answer as it came, a
  document of its own with ``total_pages`` and ``data``, beside what was asked for
  and when.
* Study results: header CSV exports (a UTF-8 byte-order mark and CRLF line
  ends are accepted), one file per forecast horizon.

Every reader declares its schema, so nothing is inferred from the data. Feeds and
answers keep arriving, so they are read as streams of files: each load takes the
files that no earlier one has taken.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.sources.store import read_stored
from tidecast.sources.tables import NEWS_RECORD

_ANY_AGE = "36500d"  # a file may arrive long after it was written

FEED_FILE_SCHEMA = "asset_id long, metric string, ts timestamp, value double, loaded_at timestamp, feed_file string"
# times carry their offset and microseconds; spaces around a metric's name are part of it
FEED_FILE_OPTIONS = {"header": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

NEWS_ANSWER_SCHEMA = T.StructType([T.StructField("total_pages", T.IntegerType()),
                                   T.StructField("data", T.ArrayType(NEWS_RECORD))])
NEWS_FILE_SCHEMA = ("page_id long, batch string, ticker string, range_from date, range_to date, page int, "
                    "fetched_at timestamp, status int, answer string")
NEWS_FILE_OPTIONS = {"timestampFormat": FEED_FILE_OPTIONS["timestampFormat"]}

RESULTS_FILE_SCHEMA = T.StructType([
    T.StructField("model_type", T.StringType()), T.StructField("time_steps", T.IntegerType()),
    T.StructField("sentiment", T.StringType()), T.StructField("study", T.LongType()),
    T.StructField("mape", T.DoubleType()),
])


def metric_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The feed rows of the files in ``folder``, as a stream; a value that is not a number is null."""
    rows = spark.readStream.schema(FEED_FILE_SCHEMA).options(**FEED_FILE_OPTIONS, maxFileAge=_ANY_AGE).csv(folder)
    value = F.when(~F.isnan("value"), F.col("value"))
    return rows.select("asset_id", "metric", "ts", value.alias("value"), "feed_file", "loaded_at")


def news_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The news pages of the answers saved in ``folder``, as a stream.

    Requests logged without an answer, or with a status other than 200, are not pages. A broken answer gives a page without data.
    """
    rows = spark.readStream.schema(NEWS_FILE_SCHEMA).options(**NEWS_FILE_OPTIONS, maxFileAge=_ANY_AGE).json(folder)
    rows = rows.where("answer IS NOT NULL AND coalesce(status, 200) = 200")
    return rows.withColumn("answer", F.from_json("answer", NEWS_ANSWER_SCHEMA)).select(
        "page_id", "batch", "ticker", "range_from", "range_to", "page", "answer.total_pages", "fetched_at", "answer.data")


def load_new_files(rows: DataFrame, table: str, ledger: str) -> DataFrame:
    """Append the rows of all files not loaded yet to ``table``, and return the whole table.

    ``ledger`` records which files a load takes before it writes, and ``table``
    lists its own files load by load. A load that was stopped is repeated with the
    same files, and what it had written already is not written twice.
    """
    query = (rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", ledger)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    spark = rows.sparkSession
    stored = read_stored(spark, table)
    return spark.createDataFrame([], rows.schema) if stored is None else spark.read.schema(rows.schema).parquet(table)


def read_results(spark: SparkSession, exports: Mapping[int, str]) -> DataFrame:
    """Study result exports, each tagged with its horizon, appended into one table.

    ``exports`` maps predicted days to a CSV path. The header line is skipped
    and columns are taken by position, so a byte-order mark before the first
    header name does not matter; CRLF line ends are read as line ends.
    """
    tables = [spark.read.schema(RESULTS_FILE_SCHEMA).option("header", "true").csv(path)
              .withColumn("predicted_days", F.lit(days).cast("int"))
              for days, path in sorted(exports.items())]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out.select("study", "model_type", "time_steps", "sentiment", "predicted_days", "mape")
