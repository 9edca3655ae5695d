"""Learners: gradient checks, planted signals through the Spark path, and save/reload round trips."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidecast.catalogue import FEATURE_COLUMNS, PRICE
from tidecast.learning import networks
from tidecast.learning import price as LP
from tidecast.learning import sentiment as LS
from tidecast.plans import learning


@pytest.mark.parametrize("family", ["cnn", "lstm"])
@pytest.mark.parametrize("task", ["regression", "classification"])
def test_gradients_match_finite_differences(family, task):
    rng = np.random.default_rng(0)
    X = rng.normal(size=(5, 4, 3))
    y = (rng.random(5) > 0.5).astype(float) if task == "classification" else rng.normal(size=5)
    model = networks.build(family, 4, 3, {"units": 3, "filters": 3, "activation": "tanh"}, rng)
    out, cache = model.forward(X)
    _, dout = networks.loss_and_grad(task, out, y)
    grads = model.backward(dout, cache)
    for name, value in model.p.items():
        flat = value.reshape(-1)
        for i in range(0, flat.size, max(flat.size // 7, 1)):
            old = flat[i]
            flat[i] = old + 1e-6
            up = networks.loss_and_grad(task, model.forward(X)[0], y)[0]
            flat[i] = old - 1e-6
            down = networks.loss_and_grad(task, model.forward(X)[0], y)[0]
            flat[i] = old
            numeric = (up - down) / 2e-6
            assert abs(numeric - grads[name].reshape(-1)[i]) <= 1e-5 + 1e-4 * abs(numeric)


def _planted_rows(spark, n=160, assets=(1, 2)):
    """Made-up daily rows whose price two rows ahead follows the first feature."""
    rng = np.random.default_rng(3)
    rows = []
    for a in assets:
        x = rng.normal(size=n)
        for t in range(n):
            feats = [float(x[t])] + [float(v) for v in rng.normal(size=len(FEATURE_COLUMNS) - 1)]
            price = float(100.0 + 10.0 * (x[t - 2] if t >= 2 else 0.0))
            rows.append((a, dt.date(2021, 1, 1) + dt.timedelta(days=t), *feats, price, 1))
    cols = ["asset_id", "date", *FEATURE_COLUMNS, PRICE, "level"]
    return spark.createDataFrame(rows, cols)


def test_price_network_learns_planted_signal_and_reloads(spark):
    rows = _planted_rows(spark)
    windows, stats = LP.supervised_windows(rows, "regression", look_back=3, predictions=10, with_sentiment=False)
    params = {"look_back": 3, "batch_size": 16, "epochs": 60, "learning_rate": 0.01, "units": 16,
              "activation": "tanh", "seed": 0}
    fits = LP.fit_trials(windows, "lstm", "regression", [(0, params)]).cache()
    outcomes = LP.regression_outcomes(fits, stats)
    scores = {r.asset_id: r.test_mape for r in LP.regression_scores(outcomes).collect()}
    assert set(scores) == {1, 2}
    # predicting the mean price would be off by about 8%; the planted relation is learned
    assert all(v < 3.0 for v in scores.values())
    test = outcomes.where(F.col("role") == "test")
    assert test.groupBy("asset_id").count().where("count != 10").count() == 0
    spec = fits.where((F.col("role") == "model") & (F.col("asset_id") == 1)).first().model
    result, task = networks.load(spec)
    fitted = fits.where((F.col("role") == "test") & (F.col("asset_id") == 1)).orderBy("sample").toPandas()
    win = windows.where((F.col("role") == "test") & (F.col("asset_id") == 1)).orderBy("sample").toPandas()
    X = np.stack([np.stack([np.asarray(r, dtype=float) for r in w]) for w in win["features"]])
    assert np.allclose(networks.predict(result, task, X), fitted["pred"].to_numpy(), atol=1e-9)


def test_fits_are_spread_by_the_size_of_their_windows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert learning.window_tasks(spark, 1) == cores
    assert learning.window_tasks(spark, 1000 * cores * learning.WINDOW_ROWS_PER_TASK) == 1000 * cores


def test_saved_weights_are_exact_and_short():
    weights = np.random.default_rng(3).normal(size=(20, 8))
    text = json.dumps(networks.pack(weights))
    assert len(text) < 0.7 * len(json.dumps(weights.tolist()))
    for saved in (json.loads(text), weights.tolist()):
        assert np.array_equal(networks.unpack(saved), weights)


def test_text_classifier_reads_the_articles_twice_an_epoch(spark):
    rows = spark.createDataFrame([(f"u{i}", [5 + i % 2, 9, 0], float(i % 2), i) for i in range(40)],
                                 "news_url string, tokens array<int>, label double, n int")
    jobs = {}
    for epochs in (2, 6):
        spark.sparkContext.setJobGroup(f"epochs-{epochs}", "text classifier")
        LS.fit_classifier(rows.where("n < 30"), rows.where("n >= 30"), {"units": 4, "epochs": epochs, "batch_size": 8})
        jobs[epochs] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"epochs-{epochs}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[6] - jobs[2] <= 8


def test_text_classifier_learns_planted_words_and_reloads(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        label = int(rng.random() < 0.5)
        ids = list(rng.integers(10, 60, size=20)) + [5 if label else 7] * 3
        rng.shuffle(ids)
        ids = [int(v) for v in ids] + [0] * (200 - len(ids))
        role = "test" if i % 10 == 0 else ("validation" if i % 10 == 1 else "fit")
        rows.append((f"u{i}", ids, float(label), role))
    df = spark.createDataFrame(rows, "news_url string, tokens array<int>, label double, role string")
    model, history = LS.fit_classifier(df.where("role = 'fit'"), df.where("role = 'validation'"),
                                       {"units": 16, "epochs": 12, "batch_size": 32})
    assert [epoch for epoch, _ in history] == list(range(1, 13))
    kept = LS.log_loss(LS.score(model, df.where("role = 'validation'")))
    assert np.isclose(kept, min(loss for _, loss in history), rtol=1e-9)
    scored = LS.score(model, df.where("role = 'test'")).toPandas()
    assert (scored.predicted == scored.label).mean() >= 0.9
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    model.write().overwrite().save(path)
    again = LS.score(PipelineModel.load(path), df.where("role = 'test'")).toPandas()
    assert np.allclose(again.probability.to_numpy(), scored.probability.to_numpy())


def test_sweep_covers_the_grid_and_resumes(spark, tiny):
    from tidecast.plans.learning import experiment_sweep
    first = experiment_sweep(spark, tiny, n_trials=1, run_id="grid-test")
    rows = first.toPandas()
    assets = rows.asset_id.nunique()
    per_asset = rows.groupby("asset_id").size()
    # 2 models x 2 arms x 3 look-backs x (6 regression repeats + 1 classification run)
    assert (per_asset == 84).all() and assets >= 1
    assert rows.value.dropna().ge(0).all()
    again = experiment_sweep(spark, tiny, n_trials=1, run_id="grid-test").toPandas()
    key = ["asset_id", "task", "model_type", "time_steps", "sentiment", "repeat"]
    a = rows.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a[key + ["study"]].equals(b[key + ["study"]])


def test_pooled_linear_learner_learns_planted_signal(spark):
    rows = _planted_rows(spark, n=120, assets=(1, 2, 3))
    windows, stats = LP.supervised_windows(rows, "regression", look_back=3, predictions=10, with_sentiment=False)
    fits = LP.fit_pooled(windows, "regression", [(0, {"epochs": 50, "reg_param": 0.0})])
    scores = {r.asset_id: r.test_mape for r in LP.regression_scores(LP.regression_outcomes(fits, stats)).collect()}
    assert set(scores) == {1, 2, 3}
    assert all(v < 2.0 for v in scores.values())
