"""File sources read back what the providers write."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidecast.sources.files import load_new_files, metric_feeds, news_pages, read_results


def deliver(folder, name, lines):
    """A made-up provider file."""
    os.makedirs(os.path.join(folder, os.path.dirname(name)), exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write("\n".join(lines) + "\n")


def test_each_metric_file_is_loaded_once(spark, tmp_path):
    folder, table, ledger = (str(tmp_path / x) for x in ("files", "table", "ledger"))
    line = "1, Hash-Rate ,2021-01-01T00:00:00.000001+00:00,{},2021-01-02T02:00:00.500000+02:00".format
    deliver(folder, "feed_file=hash-rate%2F2021.csv/a.csv", [line("0.1"), line("0.1"), line("NaN"), line(""), line("0.0")])
    load = lambda: load_new_files(metric_feeds(spark, folder), table, ledger)
    rows = load().select("*", F.unix_micros("ts").alias("t"), F.unix_micros("loaded_at").alias("l")).collect()
    assert sorted((r.value is None, r.value or 0) for r in rows) == [(False, 0), (False, 0.1), (False, 0.1), (True, 0), (True, 0)]
    assert {(r.asset_id, r.metric, r.feed_file, r.t, r.l) for r in rows} == {
        (1, " Hash-Rate ", "hash-rate/2021.csv", 1609459200000001, 1609545600500000)}
    assert load().count() == 5

    # a late file, older than those loaded before, adds its own rows
    deliver(folder, "feed_file=patch%2F2021-02-01.csv/b.csv", [line("7.5")])
    os.utime(os.path.join(folder, "feed_file=patch%2F2021-02-01.csv/b.csv"), (10**9, 10**9))
    assert load().count() == 6

    # a load that stopped after writing, before it was recorded as done, is repeated without doubling rows
    last = max((tmp_path / "ledger" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    assert load().count() == 6
    # one that stopped before writing loses nothing
    deliver(folder, "feed_file=patch%2F2021-02-02.csv/c.csv", [line("8.5")])
    with pytest.raises(Exception):
        fail = F.udf(lambda v: 1 / 0, "double")
        load_new_files(metric_feeds(spark, folder).withColumn("value", fail("value")), table, ledger)
    assert load().count() == 7


def test_saved_answers_keep_every_field(spark, tmp_path):
    record = {"news_url": "u", "image_url": None, "title": " É\r\n\t\"x\" ", "text": "a\u2028b", "source_name": "", "date": "d",
              "topics": [], "sentiment": None, "type": "Article", "tickers": ["A", None]}
    asked = {"batch": "b", "ticker": "A", "range_from": "2021-01-01", "range_to": "2021-03-31", "page": 1,
             "fetched_at": "2021-04-01T00:00:00.000001+00:00"}
    answers = [{"total_pages": 2, "data": [record, record, None]}, {"total_pages": 2, "data": []}]
    folder = str(tmp_path / "answers")
    deliver(folder, "a.json", [json.dumps(asked | {"page_id": i, "answer": json.dumps(a)}) for i, a in enumerate(answers)]
            + [json.dumps(asked | {"page_id": 2, "answer": "<html>"})])
    load = lambda: load_new_files(news_pages(spark, folder), str(tmp_path / "table"), str(tmp_path / "ledger"))
    assert load().count() == load().count() == 3
    rows = {r.page_id: r.asDict(recursive=True) for r in load().collect()}
    assert [rows[i]["data"] for i in range(3)] == [answers[0]["data"], [], None]
    assert [rows[i]["total_pages"] for i in range(3)] == [2, 2, None]
    assert rows[0]["range_to"] == dt.date(2021, 3, 31) and rows[0]["page"] == 1


def test_result_exports_with_bom_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="results-")
    paths = {}
    # made-up exports in the shape the sweep writes
    for days, rows in [(1, ["CNN,5,No,1001,0.5", "LSTM,10,Yes,1002,"]), (5, ["cnn ,20,yes,1003,3.25"])]:
        path = os.path.join(folder, f"{days}_day_results.csv")
        with open(path, "wb") as fh:
            fh.write(("﻿Model Type,Time Steps,Sentiment,Study,MAPE\r\n" + "\r\n".join(rows) + "\r\n").encode("utf-8"))
        paths[days] = path
    got = sorted(tuple(r) for r in read_results(spark, paths).collect())
    assert got == [(1001, "CNN", 5, "No", 1, 0.5), (1002, "LSTM", 10, "Yes", 1, None), (1003, "cnn ", 20, "yes", 5, 3.25)]
