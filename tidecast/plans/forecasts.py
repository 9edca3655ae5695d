"""Forecasts beyond one model per asset: a monthly backtest, and models shared by all assets."""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.catalogue import FEATURE_COLUMNS, METRIC_COLUMNS, PRICE
from tidecast.learning import walk_forward
from tidecast.operators import evaluation as E
from tidecast.operators import timeseries as TS
from tidecast.plans import modelling as M
from tidecast.plans.context import context
from tidecast.sources import models as saved

cloudpickle.register_pickle_by_value(walk_forward)  # executors need not have this package installed

BACKTEST = "asset_id long, target_date date, sentiment boolean, actual double, last_price double, predicted double"


def walk_forward_backtest(spark: SparkSession, location: str) -> DataFrame:
    """Each asset's price forecast month by month from earlier months only, with and without sentiment.

    Beside the forecasts, each arm's mean absolute percentage error per asset is
    written, next to that of simply keeping the last price.
    """
    ctx = context(spark, location)
    rows = M.modelling_stage(ctx).withColumn("level", M.sentiment_level())
    windows = TS.lookback_windows(rows, ["asset_id"], [*FEATURE_COLUMNS, "level", PRICE], PRICE, M.LOOK_BACK, M.HORIZON)
    fit = walk_forward.forecast_asset
    found = windows.select("asset_id", "target_date", "features", "target").groupBy("asset_id").applyInPandas(
        lambda pdf: fit(pdf), BACKTEST)  # a group is one asset's days
    found = found.withColumn("predicted", F.when(~F.isnan("predicted"), F.col("predicted")))
    forecasts = ctx.write("walk_forward", found)
    by, scored = ["asset_id", "sentiment"], forecasts.where(F.col("predicted").isNotNull())
    kept = E.mape(scored.drop("predicted").withColumnRenamed("last_price", "predicted"), by)
    ctx.write("walk_forward_errors", E.mape(scored, by).select(*by, "mape").join(
        kept.select(*by, F.col("mape").alias("last_price_mape")), by))
    return forecasts


def _relative(windows: DataFrame, n_metrics: int) -> DataFrame:
    """Windows with a ``vector`` that has no unit: each metric relative to its mean in the window, then the levels.

    So assets of any size share one model, and one that it never saw needs no
    statistics of its own. The last metric is the price; ``unit`` is its last value,
    or 1 if that is 0.
    """
    last = F.element_at(F.element_at("features", -1), n_metrics)
    parts = []
    for i in range(n_metrics):
        column = F.transform("features", lambda row, i=i: F.coalesce(row[i], F.lit(0.0)))
        mean = F.aggregate(column, F.lit(0.0), lambda a, x: a + x) / F.size("features")
        parts.append(F.transform(column, lambda x, mean=mean: F.coalesce(F.try_divide(x, mean) - 1, F.lit(0.0))))
    parts.append(F.transform("features", lambda row: row[n_metrics]))
    return windows.withColumn("vector", array_to_vector(F.concat(*parts))) \
                  .withColumn("unit", F.when(last != 0, last).otherwise(1.0))


def pooled_forecasts(spark: SparkSession, location: str) -> DataFrame:
    """Hold-out forecasts of every asset from one price model and one direction model for all of them.

    Both models are saved, and the forecasts are those of the saved copies.
    """
    ctx = context(spark, location)
    rows = M.modelling_stage(ctx).withColumn("level", M.sentiment_level())
    signals = M.direction_rows(ctx).withColumn("level", M.sentiment_level())
    parts, root, version = [], ctx.lasting_path("pooled_models"), uuid.uuid4().hex
    for task, table, target, held, learner, reader in (
            ("regression", rows, PRICE, M.PREDICTIONS, LinearRegression(regParam=0.01), LinearRegressionModel),
            ("classification", signals, "signal", M.DIRECTION_PREDICTIONS, LogisticRegression(regParam=0.01, family="binomial"),
             LogisticRegressionModel)):
        split = TS.tail_split(table, ["asset_id"], M.LOOK_BACK, held)
        windows = TS.lookback_windows(split, ["asset_id", "part"], [*METRIC_COLUMNS, "level"], target, M.LOOK_BACK, M.HORIZON)
        windows = ctx.write(f"pooled_windows/{task}", _relative(windows, len(METRIC_COLUMNS)))
        price = task == "regression"
        label = F.col("target") / F.col("unit") - 1 if price else F.col("target").cast("double")
        train = windows.where((F.col("part") == "train") & F.col("target").isNotNull()).select("vector", label.alias("label"))
        test = windows.where(F.col("part") == "test")
        if train.isEmpty():
            scored = test.withColumn("forecast", F.lit(None).cast("double"))
        else:
            learner.setFeaturesCol("vector").fit(train).save(f"{root}/{version}/{task}")
            scored = reader.load(f"{root}/{version}/{task}").setFeaturesCol("vector").transform(test)
            scored = scored.withColumn("forecast", F.col("unit") * (1 + F.col("prediction")) if price else vector_to_array("probability")[1])
        value = lambda column, kind, wanted: (F.col(column) if wanted else F.lit(None)).cast(kind)
        parts.append(scored.select(
            F.lit(task).alias("task"), "asset_id", F.col("sample").cast("int").alias("step"), "target_date",
            value("target", "double", price).alias("actual"), value("forecast", "double", price).alias("predicted"),
            value("target", "int", not price).alias("label"), value("forecast", "double", not price).alias("probability")))
    saved.publish(spark, root, version)
    return parts[0].unionByName(parts[1])
