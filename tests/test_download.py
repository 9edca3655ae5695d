"""Downloads ask once for what is missing, keep failures as rows, and never repeat a good answer."""

import json
import os
from functools import partial

from pyspark.sql import functions as F

from tidecast.plans.context import context
from tidecast.plans.download import download_missing_articles, pull_news_pages
from tidecast.plans.news import article_table
from tidecast.sources.fetch import fetch_articles
from tidecast.sources.files import load_new_files, news_pages

RANGES = "batch string, ticker string, range_from date, range_to date"


def test_missing_pages_are_requested_until_they_come(spark, tiny, tmp_path):
    asked = str(tmp_path)

    def answer(url):  # stands in for the hosts: one link in seven fails at first, another is gone
        seen = os.path.join(asked, url.replace("/", "_").replace(":", "_"))
        first = not os.path.exists(seen)
        with open(seen, "a") as log:
            log.write("x")
        if hash_of(url) % 7 == 0 and first:
            raise OSError("connection reset")
        return (404, None) if hash_of(url) % 7 == 1 else (200, f"<p>{url}</p>")

    hash_of = lambda url: sum(url.encode())
    fetch = partial(fetch_articles, url_col="url", fetcher=answer, partitions=4)
    runs = [{r.news_url: r for r in download_missing_articles(spark, tiny, fetch).collect()} for _ in range(3)]
    pages = spark.read.parquet(f"{tiny}/article_html.parquet")
    have = {r.url for r in pages.where("status = 200 and html is not null").collect()}
    links = {r.news_url for r in article_table(context(spark, tiny)).collect() if r.news_url}
    attempts = {r.url: r["count"] for r in pages.groupBy("url").count().collect()}
    times = {name: os.path.getsize(os.path.join(asked, name)) for name in os.listdir(asked)}
    for n, rows in enumerate(runs):
        assert set(rows) == links - have and rows
        for url, r in rows.items():
            kind = hash_of(url) % 7
            assert r.attempts == attempts.get(url, 0) and (r.last_status is None) == (r.attempts == 0)
            assert (r.html is None) == (r.error is not None) == (kind == 1 or (kind == 0 and n == 0))
            assert r.status == (404 if kind == 1 else None if kind == 0 and n == 0 else 200)
            assert times[url.replace("/", "_").replace(":", "_")] == {0: 2, 1: 3}.get(kind, 1)


def test_all_pages_of_each_range_are_pulled_once(spark, tmp_path):
    ranges = spark.createDataFrame([("b", t) for t in ("FULL", "GONE", "ONE", "HOLE", "FULL")], "batch string, ticker string").select(
        "*", F.lit("2021-01-01").cast("date").alias("range_from"), F.lit("2021-03-31").cast("date").alias("range_to"))
    totals, requests = {"FULL": 3, "ONE": 1, "HOLE": 3}, []

    def fetch(wanted):  # made-up answers: an empty last page, a range that is gone, and one page that fails
        rows = []
        for r in wanted.collect():
            requests.append((r.ticker, r.page))
            total = totals.get(r.ticker)
            good = total is not None and (r.ticker, r.page) != ("HOLE", 2)
            data = [] if r.page == 3 else [{"news_url": f"{r.ticker}{r.page}"}] * 2
            rows.append((*r, (200 if good else None if total else 404), json.dumps({"total_pages": total, "data": data}) if good else None))
        return spark.createDataFrame(rows, f"{RANGES}, page int, status int, answer string").withColumn("fetched_at", F.current_timestamp())

    folder = str(tmp_path / "answers")
    want = {("FULL", 1, 200, 3, 2), ("FULL", 2, 200, 3, 2), ("FULL", 3, 200, 3, 0), ("GONE", 1, 404, None, None), ("ONE", 1, 200, 1, 2),
            ("HOLE", 1, 200, 3, 2), ("HOLE", 2, None, None, None), ("HOLE", 3, 200, 3, 0)}
    pull = lambda **options: [(r.ticker, r.page, r.status, r.total_pages, r.n_records)
                              for r in pull_news_pages(ranges, folder, fetch, **options).collect()]
    for asked in (8, 2):  # the second time only what failed
        requests.clear()
        rows = pull()
        assert set(rows) == want and len(rows) == 8 and len(requests) == asked
    loaded = load_new_files(news_pages(spark, folder), str(tmp_path / "table"), str(tmp_path / "ledger"))
    assert loaded.count() == 6 == loaded.select("page_id").distinct().count()
    requests.clear()
    assert set(pull(refresh=True)) == want and len(requests) == 8
