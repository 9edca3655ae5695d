"""Per-asset price and direction networks: data preparation, search and scoring.

Spark prepares everything per asset: the tail hold-out, look-back windows,
the fit/validation marks and the min-max statistics (fitted on the rows the
fit windows use). Trials fan out by exploding a short literal list of drawn
parameter sets, and ``groupBy(asset_id, trial).applyInPandas`` fits one
network per group. A group holds one asset's windows, at most one per day
of its history, so it stays small however many raw readings the asset has.
Predictions come back to Spark, which maps them to price units and
evaluates them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.catalogue import FEATURE_COLUMNS, METRIC_COLUMNS, PRICE
from tidecast.learning import networks
from tidecast.operators import evaluation as E
from tidecast.operators import scaling as SC
from tidecast.operators import timeseries as TS

# The network code travels with the fit function, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(networks)

HORIZON = 2
VALIDATION_FRACTION = 0.1

# Search spaces of the two price tasks: the values each drawn parameter takes.
REGRESSION_SPACE = {
    "look_back": [5, 10, 20, 30],
    "batch_size": [8, 16, 32],
    "epochs": [10, 20, 50, 100],
    "activation": ["tanh", "relu"],
    "learning_rate": (1e-5, 1e-1),
    "units": [16, 32, 64],
    "filters": [32],
}
CLASSIFICATION_SPACE = {
    "look_back": [5, 10, 20, 30],
    "batch_size": [8, 16],
    "epochs": [10, 20, 50, 100],
    "activation": ["tanh", "relu"],
    "learning_rate": (1e-5, 1e-1),
    "units": [32, 64],
    "filters": [42],
}


def draw_params(space: dict, n_trials: int, seed: int, fixed: dict | None = None) -> list[dict]:
    """``n_trials`` parameter sets drawn with a seeded generator; ``fixed`` values win.

    A (low, high) pair is drawn log-uniformly; a list uniformly.
    """
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_trials):
        p = {}
        for name, values in space.items():
            if isinstance(values, tuple):
                lo, hi = values
                p[name] = float(np.exp(rng.uniform(np.log(lo), np.log(hi))))
            else:
                p[name] = values[int(rng.integers(len(values)))]
        p.update(fixed or {})
        out.append(p)
    return out


def supervised_windows(rows: DataFrame, task: str, look_back: int, predictions: int,
                       with_sentiment: bool, horizon: int = HORIZON,
                       val_fraction: float = VALIDATION_FRACTION) -> tuple[DataFrame, DataFrame]:
    """Scaled windows (asset_id, role, sample, target_date, features, y, actual) and the scaler statistics.

    ``rows`` are modelling rows with ``level`` (and ``signal`` for the
    direction task). Roles: 'fit', 'validation' (the last fraction of the
    training windows) and 'test' (the P hold-out windows).
    """
    target = PRICE if task == "regression" else "signal"
    features = list(FEATURE_COLUMNS if task == "regression" else METRIC_COLUMNS) + \
        (["level"] if with_sentiment else [])
    split = TS.tail_split(rows, ["asset_id"], look_back, predictions)
    raw = TS.lookback_windows(split.where(F.col("part") == "train"), ["asset_id"], [target], target,
                              look_back, horizon)
    marked = TS.validation_split(raw, ["asset_id"], val_fraction)
    cut = marked.where(F.col("role") == "fit").groupBy("asset_id").agg(F.max("target_date").alias("_cut"))
    train_rows = split.where(F.col("part") == "train").join(cut, "asset_id", "left") \
                      .where(F.col("_cut").isNull() | (F.col("date") <= F.col("_cut")))
    scaled_cols = features + ([PRICE] if task == "regression" else [])
    stats = SC.fit_minmax(train_rows, ["asset_id"], scaled_cols)
    scaled = SC.apply_minmax(split.withColumn("actual", F.col(target).cast("double")), stats,
                             ["asset_id"], scaled_cols)
    windows = TS.lookback_windows(scaled, ["asset_id", "part"], features, target, look_back, horizon,
                                  carry=["actual"])
    n_train = F.count(F.lit(1)).over(Window.partitionBy("asset_id", "part"))
    role = F.when(F.col("part") == "test", "test") \
            .when(F.col("sample") > F.floor(n_train * F.lit(1.0 - val_fraction)), "validation") \
            .otherwise("fit")
    out = windows.select("asset_id", role.alias("role"), F.col("sample").cast("int").alias("sample"),
                         "target_date", "features", F.col("target").cast("double").alias("y"), "actual")
    return out, stats


FIT_SCHEMA = T.StructType([
    T.StructField("asset_id", T.LongType()), T.StructField("trial", T.IntegerType()),
    T.StructField("role", T.StringType()), T.StructField("sample", T.IntegerType()),
    T.StructField("target_date", T.DateType()), T.StructField("actual", T.DoubleType()),
    T.StructField("y", T.DoubleType()), T.StructField("pred", T.DoubleType()),
    T.StructField("best_epoch", T.IntegerType()), T.StructField("model", T.StringType()),
])


def _fit_group(family: str, task: str):
    def fit_one(pdf: pd.DataFrame, trial: int, params: dict) -> list[tuple]:
        model_family = str(params.get("family", family)).lower()
        asset = int(pdf["asset_id"].iloc[0])

        def arrays(role):
            part = pdf[pdf["role"] == role]
            if part.empty:
                return part, np.zeros((0, 1, 1)), np.zeros(0)
            X = np.stack([np.stack([np.asarray(r, dtype=float) for r in w]) for w in part["features"]])
            return part, np.nan_to_num(X), part["y"].to_numpy(dtype=float)

        fit_rows, X, y = arrays("fit")
        val_rows, Xv, yv = arrays("validation")
        test_rows, Xt, _ = arrays("test")
        # too few windows to fit: the rows stay, without a prediction
        result = networks.fit(model_family, task, X, y, Xv, yv, params,
                              seed=int(params.get("seed", trial))) if len(X) else None
        out = []
        for rows, Xr in ((val_rows, Xv), (test_rows, Xt)):
            preds = networks.predict(result, task, Xr) if result and len(rows) else [None] * len(rows)
            out += [(asset, trial, r.role, r.sample, r.target_date, r.actual, r.y, p,
                     result.best_epoch if result else None, None) for r, p in zip(rows.itertuples(), preds)]
        if result:
            weights = {k: networks.pack(v) for k, v in result.model.p.items()}
            out.append((asset, trial, "model", None, None, None, None, None, result.best_epoch, json.dumps({
                "family": model_family, "task": task, "params": params, "weights": weights,
                "look_back": int(X.shape[1]), "n_features": int(X.shape[2]), "history": result.history})))
        return out

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        trials = json.loads(pdf["trials"].iloc[0])
        pdf = pdf.sort_values(["role", "sample"])
        out = [row for number, params in trials for row in fit_one(pdf, int(number), params)]
        return pd.DataFrame(out, columns=[f.name for f in FIT_SCHEMA.fields])
    return run


def fit_trials(windows: DataFrame, family: str, task: str, trials: list[tuple[int, dict]],
               per_group: int = 1) -> DataFrame:
    """Fit one network per asset and (number, parameters) trial.

    Trials are cut into chunks of ``per_group``; each asset's windows are
    copied once per chunk and a task fits the chunk's trials one after
    another. One trial per group gives the most parallelism; larger chunks
    (a whole study, in the sweep) keep the shuffled copies few. Returns
    validation and test predictions (scaled) and one 'model' row per fit
    holding its weights and loss history as JSON.
    """
    chunks = [trials[i:i + per_group] for i in range(0, len(trials), max(per_group, 1))]
    lit_chunks = F.array(*[F.struct(F.lit(c).alias("_chunk"),
                                    F.lit(json.dumps([[n, p] for n, p in chunk])).alias("trials"))
                           for c, chunk in enumerate(chunks)])
    fanned = windows.select("*", F.inline(lit_chunks))
    return fanned.groupBy("asset_id", "_chunk").applyInPandas(_fit_group(family, task), FIT_SCHEMA)


def params_map(trials: list[dict]):
    """Literal map column of each trial's parameters, as strings, indexed by trial number."""
    maps = [F.create_map(*[x for k, v in sorted(p.items()) for x in (F.lit(k), F.lit(str(v)))])
            for p in trials]
    return F.element_at(F.array(*maps), F.col("trial") + 1)


def study_name(task: str, family: str, look_back: int | None, with_sentiment: bool, version: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    lb = "Lsearch" if look_back is None else f"L{look_back}"
    arm = "with-sent" if with_sentiment else "without-sent"
    return f"{task}-{family}-{lb}-{arm}-v{version}-{stamp}"


def regression_outcomes(fits: DataFrame, stats: DataFrame) -> DataFrame:
    """Predictions mapped back to price units: asset_id, trial, role, sample, target_date, actual, predicted."""
    preds = fits.where(F.col("role").isin("validation", "test"))
    back = SC.invert_minmax(preds.withColumnRenamed("pred", PRICE), stats.select(
        "asset_id", f"{PRICE}__min", f"{PRICE}__max"), ["asset_id"], {PRICE: PRICE})
    return back.select("asset_id", "trial", "role", "sample", "target_date", "actual",
                       F.col(PRICE).alias("predicted"))


def regression_scores(outcomes: DataFrame) -> DataFrame:
    by = ["asset_id", "trial"]
    val = E.mape(outcomes.where(F.col("role") == "validation"), by).select(*by, F.col("mape").alias("val_mape"))
    test = E.mape(outcomes.where(F.col("role") == "test"), by).select(*by, F.col("mape").alias("test_mape"))
    return val.join(test, by, "full")


def classification_outcomes(fits: DataFrame) -> DataFrame:
    preds = fits.where(F.col("role").isin("validation", "test"))
    return preds.select("asset_id", "trial", "role", "sample", "target_date",
                        F.col("actual").cast("int").alias("label"), F.col("pred").alias("probability"),
                        (F.col("pred") > 0.5).cast("int").alias("predicted"))


def classification_scores(outcomes: DataFrame) -> DataFrame:
    by = ["asset_id", "trial"]
    outcomes = outcomes.where(F.col("predicted").isNotNull())
    val = E.binary_metrics(outcomes.where(F.col("role") == "validation"), by) \
        .select(*by, F.col("accuracy").alias("val_accuracy"))
    test = E.binary_metrics(outcomes.where(F.col("role") == "test"), by).drop("n")
    return val.join(test, by, "full")


def mark_best(scores: DataFrame, column: str, lowest: bool) -> DataFrame:
    """best is true on one row per asset and study: the best ``column``, ties to the smaller trial.

    Where no trial of an asset could be scored, the smallest trial is marked.
    """
    order = F.col(column).asc_nulls_last() if lowest else F.col(column).desc_nulls_last()
    w = Window.partitionBy("asset_id", "study").orderBy(order, F.col("trial"))
    return scores.withColumn("best", (F.row_number().over(w) == 1))


def all_asset_trials(rows: DataFrame, n_trials: int) -> DataFrame:
    """Every asset with modelling rows, once per trial number (trials with no windows stay, with nulls)."""
    return rows.select("asset_id").distinct().select(
        "asset_id", F.explode(F.sequence(F.lit(0), F.lit(n_trials - 1))).alias("trial"))


def score_windows(windows: DataFrame) -> DataFrame:
    """``windows`` with ``pred``, the output of each row's saved ``model`` on its scaled ``features``."""
    def score(batches):
        for pdf in batches:
            preds = []
            for spec, rows in zip(pdf["model"], pdf["features"]):
                result, task = networks.load(spec)
                window = np.nan_to_num(np.stack([np.asarray(r, dtype=float) for r in rows]))
                preds.append(float(networks.predict(result, task, window[None])[0]))
            yield pdf.drop(columns=["model", "features"]).assign(pred=preds)

    kept = T.StructType([f for f in windows.schema if f.name not in ("model", "features")])
    return windows.mapInPandas(score, T.StructType([*kept, T.StructField("pred", T.DoubleType())]))


def latest_forecasts(rows: DataFrame, models: DataFrame, task: str) -> DataFrame:
    """``asset_id`` and ``pred`` from each asset's last rows and its saved model.

    ``models`` holds an asset's network, its look-back and the scaling statistics
    of its training rows. Assets with fewer rows than the look-back have none.
    """
    names = [*(FEATURE_COLUMNS if task == "regression" else METRIC_COLUMNS), "level"]
    features = [c for c in names if f"{c}__min" in models.columns]
    age = F.row_number().over(Window.partitionBy("asset_id").orderBy(F.col("date").desc()))
    recent = (rows.select("asset_id", "date", *features, age.alias("age"))
                  .join(models.select("asset_id", "look_back"), "asset_id").where("age <= look_back"))
    scaled = SC.apply_minmax(recent, models.drop("look_back", "model"), ["asset_id"], features)
    row = F.struct("date", F.array(*[F.col(c).cast("double") for c in features]).alias("values"))
    windows = scaled.groupBy("asset_id", "look_back").agg(F.array_sort(F.collect_list(row)).alias("rows")) \
                    .where(F.size("rows") == F.col("look_back"))
    found = score_windows(windows.join(models.select("asset_id", "model"), "asset_id").select(
        "asset_id", "model", F.col("rows.values").alias("features")))
    if task == "regression":
        found = SC.invert_minmax(found, models.select("asset_id", f"{PRICE}__min", f"{PRICE}__max"), ["asset_id"], {"pred": PRICE})
    return found.select("asset_id", "pred")


def forecast_steps(outcomes: DataFrame, keys: Sequence[str] = ("asset_id", "trial")) -> DataFrame:
    """Test outcomes numbered step 1 to P in date order per asset (and trial)."""
    w = Window.partitionBy(*keys).orderBy("target_date", "sample")
    return outcomes.where(F.col("role") == "test").withColumn("step", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- pooled MLlib learners

def fit_pooled(windows: DataFrame, task: str, trials: list[tuple[int, dict]]) -> DataFrame:
    """One MLlib model per trial over every asset's (per-asset scaled) fit windows.

    Regression uses LinearRegression, classification LogisticRegression; the
    output has the shape ``fit_trials`` returns, so the same evaluation
    applies. ``epochs`` is the iteration count and ``reg_param`` the penalty.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.regression import LinearRegression
    # missing feature values count as 0, as in the per-asset networks
    flat = F.transform(F.flatten("features"), lambda x: F.coalesce(x, F.lit(0.0)))
    vec = windows.withColumn("features_vec", array_to_vector(flat))
    train = vec.where((F.col("role") == "fit") & F.col("y").isNotNull())
    scored_parts = []
    for number, p in trials:
        common = dict(featuresCol="features_vec", labelCol="y", maxIter=int(p.get("epochs", 20)),
                      regParam=float(p.get("reg_param", 0.0)))
        if task == "regression":
            model = LinearRegression(**common).fit(train)
            pred = F.col("prediction")
        else:
            model = LogisticRegression(**common).fit(train)
            pred = vector_to_array("probability")[1]
        out = model.transform(vec.where(F.col("role").isin("validation", "test")))
        scored_parts.append(out.select(
            "asset_id", F.lit(number).alias("trial"), "role", "sample", "target_date", "actual", "y",
            pred.cast("double").alias("pred"), F.lit(None).cast("int").alias("best_epoch"),
            F.lit(None).cast("string").alias("model")))
    result = scored_parts[0]
    for part in scored_parts[1:]:
        result = result.unionByName(part)
    return result
