"""Rows that must not get lost, and series results against direct sums."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tidecast.operators import news as N
from tidecast.operators import timeseries as TS
from tidecast.plans import learning, news, price
from tidecast.plans.merge import FeedMerge


def test_exponential_average_equals_direct_sums(spark):
    x = np.random.default_rng(1).random(3000)
    start = dt.date(2010, 1, 1)
    df = spark.createDataFrame([(1, start + dt.timedelta(i), float(v)) for i, v in enumerate(x)]
                               + [(2, start + dt.timedelta(i), float(i + 1)) for i in range(4)], "a long, date date, x double")
    got = TS.exponential_average(df, ["a"], "x", [3, 200]).orderBy("a", "date").toPandas()
    for span in (3, 200):
        r, top, below = 1 - 2 / (span + 1), 0.0, 0.0
        want = []
        for v in x:
            top, below = top * r + v, below * r + 1
            want.append(top / below)
        assert np.allclose(got[got.a == 1][f"ema{span}"], want, rtol=1e-10)
    assert np.allclose(got[got.a == 2].ema3, [1, 1.666667, 2.428571, 3.266667], atol=1e-6)


def test_page_audit_uses_the_largest_page_count(spark):
    pages = spark.createDataFrame([(n, "b", "T", dt.date(2021, 1, 1), dt.date(2021, 4, 1), n, total, [("Article",)])
                                   for n, total in ((1, 3), (2, 2), (3, 2))] + [(9, "b", "U", dt.date(2021, 1, 1), dt.date(2021, 4, 1), 1, 3, None)],
                                  "page_id long, batch string, ticker string, range_from date, range_to date, page int, "
                                  "total_pages int, data array<struct<type:string>>")
    assert {r.ticker: r.missing_pages for r in N.page_audit(pages).collect()} == {"T": 0, "U": 2}


def test_rejected_records_keep_their_date(spark, sf001):
    _, bad = N.split_article_records(spark.read.parquet(f"{sf001}/news_pages.parquet"))
    assert bad.where(F.col("raw_date").isNotNull() & (F.col("raw_date") != "")).count() > 0


def test_every_article_is_enriched_or_explained(spark, tiny):
    rows = news.article_enrich(spark, tiny)
    assert rows.count() == news.news_data_retrieve(spark, tiny).count()
    assert rows.where("(page_status = 'extracted') != (article_text is not null)").count() == 0


def test_every_test_window_has_a_row(spark, sf001):
    rows = learning.price_regression_train(spark, sf001, params={"epochs": 1})
    assert rows.count() == 23 and rows.where("predicted is null").count() > 0


def test_corrections_later_on_a_committed_day_count(spark, tmp_path):
    at = lambda hour: dt.datetime(2021, 1, 5, hour)
    row = lambda hour, value: (1, "m", at(0), value, "f", at(hour))
    schema = "asset_id long, metric string, ts timestamp, value double, feed_file string, loaded_at timestamp"
    merge = FeedMerge(spark, f"{tmp_path}/merge", ["m"])
    merge.run(spark.createDataFrame([row(6, 1.0)], schema))
    assert [r.value for r in merge.run(spark.createDataFrame([row(6, 1.0), row(20, 2.0)], schema)).collect()] == [2.0]


def test_stages_follow_their_inputs(spark, tiny, tmp_path):
    for table in ("feed_readings", "metric_defs"):
        spark.read.parquet(f"{tiny}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    before = price.price_data_prepare(spark, str(tmp_path)).count()
    row = spark.read.parquet(f"{tiny}/feed_readings.parquet").where("metric = 'market-price' and value > 0").limit(1)
    row.withColumn("ts", F.lit(dt.datetime(2022, 6, 1))).write.mode("append").parquet(f"{tmp_path}/feed_readings.parquet")
    assert price.price_data_prepare(spark, str(tmp_path)).count() == before + 1


def test_merging_without_new_rows_writes_nothing(spark, tmp_path):
    columns = "asset_id long, metric string, ts timestamp, value double, loaded_at timestamp, feed_file string"
    at = lambda day, hour: dt.datetime(2021, 1, day, hour)
    rows = [(1, "m", at(1, 0), 1.0, at(2, 1), "f"), (1, "m", at(1, 0), 2.0, at(3, 1), "f")]
    merge = FeedMerge(spark, str(tmp_path / "merge"), ["m"])
    versions = []
    # a second run, a row delivered later on the last day, one on a new day, and again nothing
    for more in ([], [], [(1, "m", at(1, 0), 3.0, at(3, 2), "f")], [(1, "m", at(2, 0), 4.0, at(5, 1), "f")], []):
        rows += more
        got = {r.ts: r.value for r in merge.run(spark.createDataFrame(rows, columns)).collect()}
        versions.append(merge.last_commit()[0])
    assert versions == [1, 1, 2, 3, 3] and sorted(got.values()) == [3.0, 4.0]
