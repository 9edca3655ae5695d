"""Small hand-built cases with known answers, and properties of the operators."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidecast.functions.dates import parse_news_time, utc_day
from tidecast.functions.text import clean_text, pad_sequence
from tidecast.operators import corpus as C
from tidecast.operators import evaluation as E
from tidecast.operators import feeds as FD
from tidecast.operators import news as N
from tidecast.operators import scaling as SC
from tidecast.operators import studies as S
from tidecast.operators import timeseries as TS
from tidecast.operators.ordering import global_position

D = dt.date
UTC = dt.timezone.utc


def ts(day, hour=12):
    return dt.datetime(2021, 1, day, hour, tzinfo=UTC)


def test_a_larger_feed_is_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(FD, "READINGS_PER_TASK", 10)
    feed = spark.range(200).selectExpr("id AS asset_id", "'m' AS metric", "timestamp'2020-05-01' AS ts",
                                       "1.0D AS value", "timestamp'2020-05-02' AS loaded_at")
    assert FD.readings_by_day(feed, ["m"]).rdd.getNumPartitions() == 20


def test_aligned_days_are_those_within_a_metric_range(spark):
    rows = [("a", 1, 1.0), ("a", 3, None), ("b", 3, 2.0), ("b", 4, 3.0), ("b", 7, 4.0), ("a", None, 9.0), ("c", 9, 5.0)]
    daily = spark.createDataFrame([(1, m, d, v) for m, d, v in rows], "asset_id long, metric string, d int, value_mean double") \
        .selectExpr("asset_id", "metric", "make_date(2020, 5, d) AS date", "value_mean")
    got = [(r.date and r.date.day, r.a, r.b, r.c) for r in TS.align_metrics(daily, ["a", "b", "c"]).orderBy("date").collect()]
    assert got == [(None, None, None, None), (1, 1.0, None, None), (2, None, None, None), (3, None, 2.0, None),
                   (4, None, 3.0, None), (5, None, None, None), (6, None, None, None), (7, None, 4.0, None), (9, None, None, 5.0)]


def test_daily_mean_covers_gaps(spark):
    rows = [(1, "m", ts(1), 1.0, "m/2021.csv", ts(1, 13)), (1, "m", ts(1, 14), 3.0, "m/2021.csv", ts(1, 15)),
            (1, "m", ts(3), 5.0, "m/2021.csv", ts(3, 13))]
    df = spark.createDataFrame(rows, "asset_id long, metric string, ts timestamp, value double, "
                                     "feed_file string, loaded_at timestamp")
    wide = TS.align_metrics(FD.daily_metric_means(df, ["m"]), ["m"]).orderBy("date").collect()
    assert [(r.date, r.m) for r in wide] == [(D(2021, 1, 1), 2.0), (D(2021, 1, 2), None), (D(2021, 1, 3), 5.0)]


def test_series_are_spread_over_the_given_tasks(spark):
    daily = spark.createDataFrame([(a, "m", dt.date(2021, 1, 1), float(a)) for a in range(40)],
                                  "asset_id long, metric string, date date, value_mean double")
    wide = TS.align_metrics(daily, ["m"], tasks=13)
    assert wide.rdd.getNumPartitions() == 13
    assert {r.asset_id: r.m for r in wide.collect()} == {a: float(a) for a in range(40)}


def test_corrections_and_copies_resolve_to_latest(spark):
    # made-up deliveries: an exact copy, a later correction, NaN and an unknown metric
    rows = [(1, "m", ts(1), 1.0, "m/2021.csv", ts(1, 13)), (1, "m", ts(1), 1.0, "m/2021.csv", ts(1, 13)),
            (1, " M ", ts(1), 9.0, "patch/x.csv", ts(5)), (1, "m", ts(2), float("nan"), "m/2021.csv", ts(2, 13)),
            (1, "other", ts(2), 4.0, "other/2021.csv", ts(2, 13))]
    df = spark.createDataFrame(rows, "asset_id long, metric string, ts timestamp, value double, "
                                     "feed_file string, loaded_at timestamp")
    reasons = sorted(r.reason for r in FD.validate_feed(df, ["m"]).collect())
    assert reasons == ["duplicate", "missing_value", "ok", "superseded", "unknown_metric"]
    daily = {(r.date, r.metric): (r.value_mean, r.n_readings) for r in FD.daily_metric_means(df, ["m"]).collect()}
    assert daily == {(D(2021, 1, 1), "m"): (9.0, 1), (D(2021, 1, 2), "m"): (None, 1)}


def test_fill_keeps_only_priced_days(spark):
    df = spark.createDataFrame([(1, D(2021, 1, d), m, p) for d, (m, p) in
                                enumerate([(None, 10.0), (5.0, 11.0), (7.0, None), (None, 12.0)], 1)],
                               "asset_id long, date date, x double, price double")
    kept = TS.drop_missing(df, ["price"])
    out = TS.fill_constant(TS.forward_fill(kept, ["asset_id"], ["x"]), ["x"]).orderBy("date").collect()
    assert [(r.x, r.price) for r in out] == [(0.0, 10.0), (5.0, 11.0), (5.0, 12.0)]


def test_news_time_parsing(spark):
    df = spark.createDataFrame([("Fri, 01 Jan 2021 22:30:00 -0500",), ("Thu, 31 Sep 2021 19:02:12 -0400",),
                                ("2021-03-12T05:07:47",), ("",), (None,)], "d string")
    out = df.select(parse_news_time("d").alias("t")).withColumn("day", utc_day("t")).collect()
    assert out[0].t == dt.datetime(2021, 1, 2, 3, 30) or out[0].t.replace(tzinfo=None) == dt.datetime(2021, 1, 2, 3, 30)
    assert out[0].day == D(2021, 1, 2)
    assert all(r.t is None for r in out[1:])


def test_polarity_labels(spark):
    df = spark.createDataFrame([(s,) for s in ["Positive", "Neutral", "Negative", "Mixed", "positive", None]],
                               "s string")
    assert [r.p for r in df.select(N.polarity("s").alias("p")).collect()] == [1, 2, 0, None, None, None]



def test_clean_text_example(spark):
    df = spark.createDataFrame([("The Coin's UP 12% to $60,000 [a_b] ^café not down!",), ("",), ("the of",)],
                               "t string")
    assert [r.c for r in df.select(clean_text("t").alias("c")).collect()] == ["coin [a_b] ^caf", "", ""]


def test_vocabulary_and_encoding(spark):
    docs = spark.createDataFrame([(1, "u1", "b a b"), (2, "u2", "c a"), (3, "u3", "")],
                                 "position long, news_url string, clean_text string")
    vocab = C.fit_vocabulary(docs.where(F.col("position") <= 2), num_words=3)
    assert sorted((r.word, r.word_id, r.n) for r in vocab.collect()) == [("a", 2, 2), ("b", 1, 2)]
    enc = {r.news_url: (r.n_known, r.tokens) for r in C.encode_tokens(docs, vocab, maxlen=4).collect()}
    assert enc == {"u1": (3, [1, 2, 1, 0]), "u2": (1, [2, 0, 0, 0]), "u3": (0, [0, 0, 0, 0])}


def test_padding(spark):
    df = spark.createDataFrame([([1, 2],), ([1, 2, 3, 4],), ([],)], "ids array<int>")
    assert [r.p for r in df.select(pad_sequence("ids", 3).alias("p")).collect()] == [[1, 2, 0], [2, 3, 4], [0, 0, 0]]


def test_direction_labels(spark):
    df = spark.createDataFrame([(1, D(2021, 1, d), p) for d, p in enumerate([10.0, 11.0, 11.0, 9.0], 1)],
                               "asset_id long, date date, market_price double")
    out = TS.direction_label(df, ["asset_id"]).orderBy("date").collect()
    assert [r.signal for r in out] == [1, 0, 0]


def test_lookback_windows_example(spark):
    df = spark.createDataFrame([(1, D(2021, 1, 1) + dt.timedelta(days=i), float(i), 10.0 * i) for i in range(8)],
                               "asset_id long, date date, x double, y double")
    out = TS.lookback_windows(df, ["asset_id"], ["x"], "y", look_back=3).orderBy("sample").collect()
    assert [([v[0] for v in r.features], r.target) for r in out] == [
        ([0.0, 1.0, 2.0], 40.0), ([1.0, 2.0, 3.0], 50.0), ([2.0, 3.0, 4.0], 60.0), ([3.0, 4.0, 5.0], 70.0)]


def test_tail_split_gives_exactly_p_test_windows(spark):
    df = spark.createDataFrame([(1, D(2021, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(30)],
                               "asset_id long, date date, x double")
    split = TS.tail_split(df, ["asset_id"], look_back=5, predictions=5)
    counts = {r.part: r["count"] for r in split.groupBy("part").count().collect()}
    assert counts == {"train": 19, "test": 11}
    w = TS.lookback_windows(split, ["asset_id", "part"], ["x"], "x", look_back=5)
    wc = {r.part: r["count"] for r in w.groupBy("part").count().collect()}
    assert wc == {"train": 13, "test": 5}


def test_chronological_split_sizes(spark):
    df = spark.createDataFrame([(f"u{i}", D(2021, 1, 1 + i // 3)) for i in range(7)], "news_url string, date date")
    parts = [r.part for r in C.chronological_split(df).orderBy("position").collect()]
    assert parts == ["train"] * 2 + ["predict"] * 5


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    pos = global_position(df.repartition(13), ["g", "k"]).toPandas().sort_values(["g", "k"])
    assert pos["position"].tolist() == list(range(1, 5001))


def test_shuffled_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 1003).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("news_url"))
    a = C.shuffled_split(df.repartition(3)).toPandas().sort_values("news_url")
    b = C.shuffled_split(df.repartition(17)).toPandas().sort_values("news_url")
    assert (a.role == "test").sum() == math.ceil(0.1 * 1003)
    assert a.role.tolist() == b.role.tolist()


def test_minmax_scaling_and_inverse(spark):
    df = spark.createDataFrame([(1, "train", 10.0), (1, "train", 20.0), (1, "test", 25.0),
                                (2, "train", 3.0), (2, "train", 3.0), (2, "test", 4.0)],
                               "asset_id long, part string, x double")
    stats = SC.fit_minmax(df.where(F.col("part") == "train"), ["asset_id"], ["x"])
    scaled = SC.apply_minmax(df, stats, ["asset_id"], ["x"])
    assert [r.x for r in scaled.orderBy("asset_id", "x").collect()] == [0.0, 1.0, 1.5, 0.0, 0.0, 1.0]
    back = SC.invert_minmax(scaled, stats, ["asset_id"], {"x": "x"})
    assert sorted(r.x for r in back.collect()) == sorted(r.x for r in df.collect())


def test_forecast_metrics_examples(spark):
    reg = spark.createDataFrame([(1, 100.0, 110.0), (1, 200.0, 180.0)], "trial_id long, actual double, predicted double")
    assert E.mape(reg, ["trial_id"]).first().mape == pytest.approx(10.0)
    cls = spark.createDataFrame([(1, y, p) for y, p in zip([1, 1, 1, 0], [1, 0, 0, 0])],
                                "trial_id long, label int, predicted int")
    m = E.binary_metrics(cls, ["trial_id"]).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((0.5, 1.0, 1 / 3, 0.5))
    roc = spark.createDataFrame([(1, y, s) for y, s in zip([0, 0, 1, 1], [0.2, 0.6, 0.5, 0.9])],
                                "trial_id long, label int, probability double")
    assert E.roc_auc(E.roc_curve(roc, ["trial_id"]), ["trial_id"]).first().auc == pytest.approx(0.75)


def test_correlations_example(spark):
    df = spark.createDataFrame([(1, a, b) for a, b in zip([1.0, 2.0, 2.0, 10.0], [1.0, 3.0, 2.0, 4.0])],
                               "asset_id long, a double, b double")
    assert TS.pairwise_correlation(df, ["asset_id"], ["a", "b"]).first().r == pytest.approx(0.831261, abs=1e-6)
    ranked = TS.average_ranks(df, ["asset_id"], ["a", "b"])
    assert TS.pairwise_correlation(ranked, ["asset_id"], ["a", "b"]).first().r == pytest.approx(0.948683, abs=1e-6)


def test_missing_dates(spark):
    present = spark.createDataFrame([(1, D(2021, 1, 1)), (1, D(2021, 1, 1)), (1, D(2021, 1, 3))],
                                    "asset_id long, date date")
    out = TS.missing_dates(present, present, ["asset_id"], "2021-01-01", "2021-01-04").orderBy("date").collect()
    assert [r.date for r in out] == [D(2021, 1, 2), D(2021, 1, 4)]


def test_backfill_merge_multiplicities(spark):
    base = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    patch = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "v string")
    out = sorted((r.v or "") for r in FD.backfill_merge(base, patch, ("v",)).collect())
    assert out == ["", "a", "a", "a", "a", "b", "c"]


def test_moving_and_exponential_averages(spark):
    df = spark.createDataFrame([(1, D(2021, 1, d), float(d)) for d in range(1, 5)],
                               "asset_id long, date date, x double")
    ma = [r.ma3 for r in TS.moving_average(df, ["asset_id"], "x", [3]).orderBy("date").collect()]
    assert ma == pytest.approx([1, 1.5, 2, 3])
    ema = [r.ema3 for r in TS.exponential_average(df, ["asset_id"], "x", [3]).orderBy("date").collect()]
    assert ema == pytest.approx([1, 1.666667, 2.428571, 3.266667], abs=1e-6)


def test_upsert_is_batch_invariant_and_idempotent(spark):
    # made-up feed rows with repeats, corrections and ties on loaded_at
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        day = int(rng.integers(1, 20))
        rows.append((int(rng.integers(1, 4)), str(rng.choice(["m", " M", "x"])), ts(day % 28 + 1),
                     float(rng.choice([1.0, 2.0, float("nan")])), f"f{int(rng.integers(0, 3))}",
                     ts(int(rng.integers(1, 28)))))
    df = spark.createDataFrame(rows, "asset_id long, metric string, ts timestamp, value double, "
                                     "feed_file string, loaded_at timestamp")
    once = FD.upsert_readings(None, df, ["m"])
    day = utc_day("loaded_at")
    first = FD.upsert_readings(None, df.where(day <= D(2021, 1, 10)), ["m"])
    second = FD.upsert_readings(first, df.where(day > D(2021, 1, 10)), ["m"])
    again = FD.upsert_readings(second, df.where(day > D(2021, 1, 10)), ["m"])

    def rows_of(d):
        return sorted(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r)
                      for r in d.collect())
    assert rows_of(once) == rows_of(second) == rows_of(again)


def test_kernel_density_matches_brute_force(spark):
    vals = [0.5, 1.0, 1.2, 3.0, 7.5, 7.6, 20.0]
    df = spark.createDataFrame([(i, 1, "CNN", 5, True, 1, v) for i, v in enumerate(vals)],
                               "study long, asset_id long, model_type string, time_steps int, sentiment boolean, "
                               "predicted_days int, mape double")
    got = S.kernel_density(df, points=50).orderBy("point").toPandas()
    x = np.array(vals)
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 50)
    want = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(got.density.to_numpy(), want, rtol=1e-9)


def test_window_layouts_keep_value_order(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0]],)], "w array<array<double>>")
    row = df.select(*[TS.reshape_windows("w", k).alias(k) for k in ["LF", "LF1", "1LF", "L11F", "flat"]]).first()
    assert row.LF == [[1.0, 2.0], [3.0, 4.0]]
    assert row.LF1 == [[[1.0], [2.0]], [[3.0], [4.0]]]
    assert row["1LF"] == [[[1.0, 2.0], [3.0, 4.0]]]
    assert row.L11F == [[[[1.0, 2.0]]], [[[3.0, 4.0]]]]
    assert row.flat == [1.0, 2.0, 3.0, 4.0]


def test_head_tail_sort_and_union(spark):
    a = spark.createDataFrame([(1, D(2021, 1, d), float(d)) for d in (3, 1, 2)], "asset_id long, date date, x double")
    b = spark.createDataFrame([(1, D(2021, 1, 3), 9.0)], "asset_id long, date date, x double")
    both = TS.union_batches([a, b])
    assert both.count() == 4
    assert [r.date.day for r in TS.sort_by_date(both, ["x"]).collect()] == [1, 2, 3, 3]
    assert [r.date.day for r in TS.first_rows(a, ["asset_id"], 2).orderBy("rank").collect()] == [1, 2]
    assert [r.date.day for r in TS.latest_rows(a, ["asset_id"], 2).orderBy("rank").collect()] == [3, 2]
