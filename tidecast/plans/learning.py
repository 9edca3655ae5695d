"""Price and direction model jobs: single fits and parameter searches per asset."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.catalogue import PRICE
from tidecast.learning import price as LP
from tidecast.plans.context import STORE_VERSION, Context, context
from tidecast.plans.modelling import direction_rows, modelling_stage, sentiment_level
from tidecast.sources import models as saved

DEFAULT_PARAMS = {"look_back": 5, "batch_size": 16, "epochs": 20, "learning_rate": 1e-3,
                  "units": 32, "filters": 32, "activation": "tanh"}
# So many rows of windows are sorted in one task.
WINDOW_ROWS_PER_TASK = 200_000


def _rows(ctx: Context, task: str) -> DataFrame:
    base = modelling_stage(ctx) if task == "regression" else direction_rows(ctx)
    return base.withColumn("level", sentiment_level())


def window_tasks(spark: SparkSession, n_window_rows: int) -> int:
    """How many tasks to spread the fits over."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_window_rows / WINDOW_ROWS_PER_TASK))


def _search(ctx: Context, task: str, family: str, with_sentiment: bool, trials: list[dict],
            predictions: int, study: str) -> tuple[DataFrame, DataFrame]:
    """Fit every trial for every asset; returns (per-trial scores, stored outcomes)."""
    rows = _rows(ctx, task)
    n_rows = modelling_stage(ctx).count()
    outcomes = None
    for look_back in sorted({int(p["look_back"]) for p in trials}):
        chosen = [(i, p) for i, p in enumerate(trials) if int(p["look_back"]) == look_back]
        tasks = window_tasks(ctx.spark, n_rows * look_back * len(chosen))
        windows, stats = LP.supervised_windows(rows.repartition(tasks, "asset_id"), task, look_back, predictions,
                                               with_sentiment)
        stats = ctx.write(f"price_scaling/study={study}/look_back={look_back}", stats)
        if family.lower() == "linear":
            fitted = LP.fit_pooled(windows, task, chosen)
        else:
            fitted = LP.fit_trials(windows, family.lower(), task, chosen)
        fits = ctx.write(f"fits/study={study}/look_back={look_back}", fitted)
        if task == "regression":
            part = LP.regression_outcomes(fits, stats)
        else:
            part = LP.classification_outcomes(fits)
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    outcomes = ctx.write(f"price_forecasts/study={study}", outcomes)
    scores = LP.regression_scores(outcomes) if task == "regression" else LP.classification_scores(outcomes)
    every = LP.all_asset_trials(rows, len(trials))
    table = every.join(scores, ["asset_id", "trial"], "left").withColumn("study", F.lit(study)) \
                 .withColumn("params", LP.params_map(trials))
    return table, outcomes


def _optimize(spark: SparkSession, location: str, task: str, family: str, with_sentiment: bool,
              n_trials: int, predictions: int, look_back: int | None, seed: int) -> DataFrame:
    ctx = context(spark, location)
    space = LP.REGRESSION_SPACE if task == "regression" else LP.CLASSIFICATION_SPACE
    fixed = {} if look_back is None else {"look_back": look_back}
    if family.lower() == "linear":
        space = dict(space, reg_param=(1e-4, 1e-1))
    trials = LP.draw_params(space, n_trials, seed, fixed)
    for p in trials:
        if family.lower() == "cnn":
            p.pop("units", None)
        else:
            p.pop("filters", None)
        p["seed"] = seed
    study = LP.study_name(task, family.lower(), look_back, with_sentiment, STORE_VERSION)
    table, _ = _search(ctx, task, family, with_sentiment, trials, predictions, study)
    if task == "regression":
        ranked = LP.mark_best(table, "val_mape", lowest=True)
        cols = ["asset_id", "study", F.col("trial").cast("int").alias("trial"), "params", "val_mape",
                "test_mape", "best"]
    else:
        ranked = LP.mark_best(table, "val_accuracy", lowest=False)
        cols = ["asset_id", "study", F.col("trial").cast("int").alias("trial"), "params", "val_accuracy",
                "accuracy", "precision", "recall", "f1", "best"]
    logged = ctx.write(f"price_trials/study={study}", ranked.select(*cols))
    if family.lower() != "linear":  # those are not kept per asset
        models = spark.read.parquet(ctx.path(f"fits/study={study}")).where(F.col("role") == "model") \
                      .select("asset_id", "trial", "look_back", "model")
        final = models.join(logged.where("best").select("asset_id", "study", "trial"), ["asset_id", "trial"]) \
                      .join(spark.read.parquet(ctx.path(f"price_scaling/study={study}")), ["asset_id", "look_back"])
        root = ctx.lasting_path(f"final_price_models/{task}")
        final.write.parquet(f"{root}/{study}")
        saved.publish(spark, root, study)
    return logged


def price_regression_optimize(spark: SparkSession, location: str, family: str = "LSTM",
                              with_sentiment: bool = True, n_trials: int = 2, predictions: int = 5,
                              look_back: int | None = None, seed: int = 1) -> DataFrame:
    """Search network parameters per asset for the price forecast; trials ranked by validation MAPE."""
    return _optimize(spark, location, "regression", family, with_sentiment, n_trials, predictions,
                     look_back, seed)


def price_classification_optimize(spark: SparkSession, location: str, family: str = "LSTM",
                                  with_sentiment: bool = True, n_trials: int = 2, predictions: int = 15,
                                  look_back: int | None = None, seed: int = 1) -> DataFrame:
    """Search network parameters per asset for the next-day direction; ranked by validation accuracy."""
    return _optimize(spark, location, "classification", family, with_sentiment, n_trials, predictions,
                     look_back, seed)


def _train(spark: SparkSession, location: str, task: str, family: str, params: dict | None,
           with_sentiment: bool, predictions: int) -> DataFrame:
    ctx = context(spark, location)
    p = dict(DEFAULT_PARAMS, **(params or {}))
    study = LP.study_name(task, family.lower(), int(p["look_back"]), with_sentiment, STORE_VERSION)
    _, outcomes = _search(ctx, task, family, with_sentiment, [p], predictions, study)
    steps = LP.forecast_steps(outcomes, ["asset_id"])
    if task == "regression":
        return steps.select("asset_id", "step", "target_date", "actual", "predicted")
    return steps.select("asset_id", "step", "target_date", "label", "probability", "predicted")


def price_regression_train(spark: SparkSession, location: str, family: str = "LSTM",
                           params: dict | None = None, with_sentiment: bool = True,
                           predictions: int = 5) -> DataFrame:
    """One network per asset with given parameters; hold-out forecasts in price units."""
    return _train(spark, location, "regression", family, params, with_sentiment, predictions)


def price_classification_train(spark: SparkSession, location: str, family: str = "LSTM",
                               params: dict | None = None, with_sentiment: bool = True,
                               predictions: int = 15) -> DataFrame:
    """One direction classifier per asset with given parameters; hold-out probabilities and classes."""
    return _train(spark, location, "classification", family, params, with_sentiment, predictions)


def final_price_models(ctx: Context, task: str) -> DataFrame:
    """Each asset's final model with its scaling statistics; the search runs first if none was ever saved."""
    root = ctx.lasting_path(f"final_price_models/{task}")
    if saved.published(ctx.spark, root) is None:
        (price_regression_optimize if task == "regression" else price_classification_optimize)(ctx.spark, ctx.location)
    return ctx.spark.read.parquet(saved.published(ctx.spark, root)).drop("study", "trial")


def price_forecast_latest(spark: SparkSession, location: str) -> DataFrame:
    """Each asset's coming price and direction, from its latest days and the saved final models.

    Nothing is trained if models are saved, however much data came in since: new
    rows move the windows, while weights and scaling stay as they were fitted.
    """
    ctx = context(spark, location)
    rows = modelling_stage(ctx).withColumn("level", sentiment_level())
    latest = rows.groupBy("asset_id").agg(F.max(F.struct("date", PRICE)).alias("last"))
    price = LP.latest_forecasts(rows, final_price_models(ctx, "regression"), "regression").withColumnRenamed("pred", "predicted_price")
    rise = LP.latest_forecasts(rows, final_price_models(ctx, "classification"), "classification").withColumnRenamed("pred", "rise_probability")
    return latest.join(price, "asset_id", "left").join(rise, "asset_id", "left").select(
        "asset_id", F.col("last.date").alias("as_of"), F.col(f"last.{PRICE}").alias("last_price"), "predicted_price",
        "rise_probability", (F.col("rise_probability") > 0.5).cast("int").alias("direction"))


# ---------------------------------------------------------------- the study grid

SWEEP_MODELS = ("CNN", "LSTM")
SWEEP_LOOK_BACKS = (5, 10, 20)
SWEEP_ARMS = (True, False)
SWEEP_TASKS = {"regression": {"predictions": 10, "repeats": 6},
               "classification": {"predictions": 15, "repeats": 1}}


def _sweep_unit(ctx: Context, task: str, look_back: int, n_trials: int, repeats: int,
                predictions: int, seed: int, run_id: str) -> DataFrame:
    """Every (model, arm, repeat, trial) of one task and look-back as one grouped fit."""
    rows = _rows(ctx, task)
    windows, stats = LP.supervised_windows(rows, task, look_back, predictions, with_sentiment=True)
    space = LP.REGRESSION_SPACE if task == "regression" else LP.CLASSIFICATION_SPACE
    trials, cells = [], []
    for model in SWEEP_MODELS:
        for arm in SWEEP_ARMS:
            for repeat in range(repeats):
                study = f"{task}-{model.lower()}-L{look_back}-{'with' if arm else 'without'}-sent-r{repeat}-{run_id}"
                draws = LP.draw_params(space, n_trials, seed + 1000 * repeat, {"look_back": look_back})
                for number, p in enumerate(draws):
                    p.update(family=model.lower(), seed=seed + repeat)
                    trials.append((len(trials), p))
                    cells.append((len(cells), model, arm, repeat, study, number))
    # the arm without sentiment drops the trailing level feature from every row
    no_level = F.transform("features", lambda r: F.slice(r, 1, F.size(r) - 1))
    parts = []
    for arm in SWEEP_ARMS:
        chosen = [(i, p) for (i, p), c in zip(trials, cells) if c[2] == arm]
        arm_windows = windows if arm else windows.withColumn("features", no_level)
        # one chunk per study: windows are copied once per study, not once per trial
        parts.append(LP.fit_trials(arm_windows, "lstm", task, chosen, per_group=n_trials))
    fits = ctx.write(f"sweep_fits/run={run_id}/task={task}/look_back={look_back}", parts[0].unionByName(parts[1]))
    if task == "regression":
        outcomes = LP.regression_outcomes(fits, stats)
        scores = LP.regression_scores(outcomes)
        pick, value, lowest = "val_mape", "test_mape", True
    else:
        outcomes = LP.classification_outcomes(fits)
        scores = LP.classification_scores(outcomes)
        pick, value, lowest = "val_accuracy", "accuracy", False
    spark = ctx.spark
    trial_map = spark.createDataFrame(cells, "trial int, model_type string, sentiment boolean, repeat int, "
                                             "study string, number int")
    # the trial map has one row per drawn trial: bounded by the grid and the trial count
    scored = scores.join(F.broadcast(trial_map), "trial")
    order = F.col(pick).asc_nulls_last() if lowest else F.col(pick).desc_nulls_last()
    w = Window.partitionBy("asset_id", "study").orderBy(order, F.col("number"))
    best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1) \
                 .select("asset_id", "study", F.when(F.col(pick).isNotNull(), F.col(value)).cast("double").alias("value"))
    studies = sorted({(c[1], c[2], c[3], c[4]) for c in cells})
    grid = F.array(*[F.struct(F.lit(m).alias("model_type"), F.lit(a).alias("sentiment"),
                              F.lit(r).alias("repeat"), F.lit(st).alias("study")) for m, a, r, st in studies])
    every = rows.select("asset_id").distinct().select("asset_id", F.inline(grid))
    out = every.join(best, ["asset_id", "study"], "left")
    return out.select("asset_id", F.lit(task).alias("task"), "model_type", F.lit(look_back).alias("time_steps"),
                      "sentiment", "repeat", F.lit(predictions).alias("predicted_days"), "study", "value")


def experiment_sweep(spark: SparkSession, location: str, n_trials: int = 100, seed: int = 1,
                     run_id: str = "sweep") -> DataFrame:
    """The study grid (model x sentiment arm x look-back, for each task) for every asset.

    Regression runs six repeats with P = 10, classification one with P = 15.
    Windows are built once per task and look-back; all models, arms, repeats
    and trials of that unit are one grouped fit. Each finished unit is stored
    under ``run_id`` and skipped when the sweep is run again, so a stopped
    sweep resumes where it stopped. Results are written one table per
    horizon.
    """
    from tidecast.sources.store import read_stored
    ctx = context(spark, location)
    units = []
    for task, conf in SWEEP_TASKS.items():
        for look_back in SWEEP_LOOK_BACKS:
            path = ctx.path(f"sweep/run={run_id}/task={task}/look_back={look_back}")
            done = read_stored(spark, path)
            if done is None:
                unit = _sweep_unit(ctx, task, look_back, n_trials, conf["repeats"], conf["predictions"],
                                   seed, run_id)
                done = ctx.write(f"sweep/run={run_id}/task={task}/look_back={look_back}", unit)
            units.append(done)
    results = units[0]
    for u in units[1:]:
        results = results.unionByName(u)
    results.write.mode("overwrite").partitionBy("predicted_days").parquet(ctx.path(f"sweep_results/run={run_id}"))
    return results
