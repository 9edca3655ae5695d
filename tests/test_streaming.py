"""Streaming jobs: restart without loss or double counting; late rows and corrections count."""

import datetime as dt
import os
import tempfile

import pytest

from tidecast.operators.feeds import daily_metric_means
from tidecast.streaming.daily_metrics import DailyMetricsStream
from tidecast.streaming.daily_sentiment import DailySentimentStream
from tidecast.operators.news import articles, daily_sentiment

UTC = dt.timezone.utc
SCHEMA = ("asset_id long, metric string, ts timestamp, value double, feed_file string, loaded_at timestamp")


def t(month, day, hour=12):
    return dt.datetime(2021, month, day, hour, tzinfo=UTC)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_metrics_stream_restarts_and_takes_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    source, root = os.path.join(folder, "in"), os.path.join(folder, "state")
    # made-up feed deliveries
    first = [(1, "m", t(1, 1), 1.0, "m/2021.csv", t(1, 1, 13)), (1, "m", t(1, 1, 14), 3.0, "m/2021.csv", t(1, 1, 15)),
             (2, " M ", t(1, 2), 5.0, "m/2021.csv", t(1, 2, 13)), (2, "x", t(1, 2), 9.0, "x/2021.csv", t(1, 2, 13))]
    late = [(1, "m", t(1, 1), 7.0, "patch/2021-04-01.csv", t(4, 1)),          # correction months later
            (3, "m", t(1, 5), float("nan"), "patch/2021-04-01.csv", t(4, 1)),  # late, missing value
            (2, "m", t(1, 2), 5.0, "m/2021.csv", t(1, 2, 13))]                 # exact repeat
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    job = DailyMetricsStream(spark, source, root, ["m"])
    before = rows_of(job.run())
    job.compact()  # fold the log into a snapshot; the result must not change
    assert rows_of(job.result()) == before
    spark.createDataFrame(late, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    job = DailyMetricsStream(spark, source, root, ["m"])  # a restarted job
    got = job.run()
    job.run()  # nothing new: no double counting
    everything = spark.createDataFrame(first + late, SCHEMA)
    assert rows_of(got) == rows_of(daily_metric_means(everything, ["m"]))
    assert rows_of(job.result()) == rows_of(got)


def test_daily_sentiment_stream_equals_batch(spark, tiny):
    folder = tempfile.mkdtemp(prefix="stream-")
    source, root = os.path.join(folder, "in"), os.path.join(folder, "state")
    pages = spark.read.parquet(os.path.join(tiny, "news_pages.parquet"))
    halves = pages.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.mode("append").parquet(source)
    first = DailySentimentStream(spark, source, root)
    first.run()
    first.compact()
    halves[1].write.mode("append").parquet(source)
    got = DailySentimentStream(spark, source, root).run()
    assert rows_of(got) == rows_of(daily_sentiment(articles(pages)))
