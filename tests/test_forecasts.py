"""The monthly backtest and the pooled models: no later row reaches a forecast, and planted relations are found."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array

from tidecast.learning.walk_forward import PENALTY, forecast_asset, monthly_forecasts
from tidecast.plans import forecasts
from tidecast.plans.context import context
from tidecast.plans.modelling import lookback_windows, direction_windows
from tidecast.sources.models import published


def series(seed, n=200):
    """Made-up windows whose price change follows one of their features."""
    rng = np.random.default_rng(seed)
    features, last = rng.normal(1e6, 50, (n, 5, 3)), rng.uniform(90, 110, n)
    target = last + 0.1 * (features[:, -1, 0] - 1e6) + 2
    return features, last, target, np.repeat(np.arange(n // 20), 20)


def test_running_sums_equal_a_fit_on_all_earlier_windows():
    features, last, target, month = series(1)
    got = monthly_forecasts(features, last, target, month)
    assert np.isnan(got[:20]).all() and not np.isnan(got[20:]).any()
    for m in (1, 4, 9):
        x, y = features[month < m].reshape(-1, 15), (target - last)[month < m]
        unit, middle = x.std(axis=0), x.mean(axis=0)
        z = (x - middle) / unit
        w = np.linalg.solve(z.T @ z / len(z) + PENALTY * np.eye(15), z.T @ (y - y.mean()) / len(z))
        want = last[month == m] + (features[month == m].reshape(-1, 15) - middle) / unit @ w + y.mean()
        assert np.allclose(got[month == m], want, atol=1e-5)
    assert np.abs(got - target)[100:].mean() < np.abs(last - target)[100:].mean() / 2


def test_later_rows_change_no_earlier_forecast():
    features, last, target, month = series(2)
    changed = target.copy()
    changed[month >= 5] *= 3
    a, b = (monthly_forecasts(features, last, t, month) for t in (target, changed))
    assert np.array_equal(a[month <= 5], b[month <= 5], equal_nan=True) and not np.allclose(a[month > 5], b[month > 5])


def test_one_window_and_constant_features():
    one = pd.DataFrame({"asset_id": [1, 1], "target_date": [dt.date(2021, 1, 9), dt.date(2021, 2, 9)],
                        "features": [[[1.0, 2.0, 10.0]] * 5, [[1.0, 2.0, 20.0]] * 5], "target": [11.0, 25.0]})
    out = forecast_asset(one)
    assert out.predicted.isna().tolist() == [True, False] * 2 and out.predicted.dropna().tolist() == [21.0, 21.0]


def test_backtest_covers_all_windows_in_both_arms(spark, sf001):
    rows = forecasts.walk_forward_backtest(spark, sf001).toPandas()
    ctx = context(spark, sf001)
    counts = ctx.cached("modelling", None).groupBy("asset_id").count().collect()
    want = {r.asset_id: r["count"] - 6 for r in counts if r["count"] > 6}
    assert rows.groupby(["sentiment", "asset_id"]).size().to_dict() == {(s, a): n for s in (True, False) for a, n in want.items()}
    first = rows.assign(month=[d.strftime("%Y%m") for d in rows.target_date])
    first = first.month == first.groupby("asset_id").month.transform("min")
    assert (rows.predicted.isna() == first).all()
    errors = spark.read.parquet(ctx.path("walk_forward_errors")).toPandas()
    assert len(errors) and errors[["mape", "last_price_mape"]].notna().all().all()


def test_pooled_models_score_every_test_window(spark, sf001):
    out = forecasts.pooled_forecasts(spark, sf001)
    rows = {(r.task, r.asset_id, r.step): r for r in out.collect()}
    for task, windows in (("regression", lookback_windows(spark, sf001)), ("classification", direction_windows(spark, sf001))):
        test = windows.where("part = 'test'").collect()
        assert test and {(t, a, s) for t, a, s in rows if t == task} == {(task, r.asset_id, r["sample"]) for r in test}
        for r in test:
            got = rows[task, r.asset_id, r["sample"]]
            if task == "regression":
                assert got.actual == r.target and got.predicted is not None and got.label is None and got.probability is None
            else:
                assert got.label == r.target and 0 <= got.probability <= 1 and got.actual is None and got.predicted is None
    ctx = context(spark, sf001)
    model = LogisticRegressionModel.load(f"{published(spark, ctx.lasting_path('pooled_models'))}/classification").setFeaturesCol("vector")
    again = model.transform(spark.read.parquet(ctx.path("pooled_windows/classification")).where("part = 'test'"))
    for r in again.select("asset_id", "sample", vector_to_array("probability")[1].alias("p")).collect():
        assert abs(rows["classification", r.asset_id, r["sample"]].probability - r.p) < 1e-12
