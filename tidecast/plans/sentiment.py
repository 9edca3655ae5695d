"""Sentiment classifier jobs: search, single fit with save and reload, and scoring of later articles."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.catalogue import METRIC_COLUMNS
from tidecast.learning import sentiment as LS
from tidecast.learning.price import draw_params
from tidecast.operators import corpus as C
from tidecast.operators import evaluation as E
from tidecast.operators.neighbours import nearmiss_undersample
from tidecast.operators.ordering import global_position
from tidecast.plans.context import STORE_VERSION, Context, context
from tidecast.plans.modelling import with_ticker
from tidecast.plans.news import article_table, corpus_split_table, token_table, vocabulary_table
from tidecast.plans.price import processed_daily_table
from tidecast.sources import models as saved

VALIDATION_FRACTION = 0.2
SEED = 1


def training_rows(ctx: Context, seed: int = SEED) -> DataFrame:
    """Labelled training articles with role fit / validation / test.

    Test is the seeded ten percent (the first rows in a seeded hash order,
    as ``shuffled_split`` picks them); validation is the last fifth of the
    remaining rows in the same order. Because the test rows come first, a
    row's place among the others is its overall place minus the test count,
    so one global numbering serves both cuts.
    """
    tokens = token_table(ctx).where((F.col("part") == "train") & F.col("polarity").isNotNull())
    total = tokens.count()
    ordered = global_position(tokens, [F.xxhash64(F.lit(seed), F.col("news_url")), F.col("news_url")],
                              out="_order", total=total)
    n_test = F.ceil(F.lit(total) * F.lit(C.TEST_FRACTION))
    n_fit = F.lit(total) - n_test
    role = (F.when(F.col("_order") <= n_test, "test")
             .when(F.col("_order") - n_test > F.floor(n_fit * F.lit(1 - VALIDATION_FRACTION)), "validation")
             .otherwise("fit"))
    return ordered.withColumn("role", role).drop("_order").withColumn("label", F.col("polarity").cast("double"))


def _prepare(rows: DataFrame):
    return LS.prepare(rows.where(F.col("role") == "fit"), rows.where(F.col("role") == "validation"))


def _test_metrics(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = LS.score(model, rows.where(F.col("role") == "test")).withColumn("label", F.col("label").cast("int"))
    return E.binary_metrics(scored.withColumn("_all", F.lit(1)), ["_all"]).drop("_all", "n")


def _save(ctx: Context, model: PipelineModel, path: str) -> None:
    """A classifier beside the vocabulary whose ids it reads."""
    model.write().overwrite().save(f"{path}/model")
    vocabulary_table(ctx).write.mode("overwrite").parquet(f"{path}/vocabulary")


def sentiment_train(spark: SparkSession, location: str, params: dict | None = None) -> DataFrame:
    """Fit one classifier, save it with its vocabulary, reload it and score the held-out test articles."""
    ctx = context(spark, location)
    p = dict(LS.DEFAULT_SENTIMENT_PARAMS, **(params or {}))
    rows = ctx.write("sentiment_rows", training_rows(ctx))
    features, blocks = _prepare(rows)
    model, _ = LS.fit_prepared(features, blocks, p)
    blocks.unpersist()
    path = ctx.path("sentiment_trained")
    _save(ctx, model, path)
    reloaded = PipelineModel.load(f"{path}/model")
    scored = LS.score(reloaded, rows.where(F.col("role") == "test"))
    return scored.select("news_url", F.col("polarity").alias("label"), "probability", "predicted")


def sentiment_optimize(spark: SparkSession, location: str, n_trials: int = 2, seed: int = SEED) -> DataFrame:
    """Search classifier parameters; every trial is logged and the best model saved as final."""
    ctx = context(spark, location)
    rows = ctx.write("sentiment_rows", training_rows(ctx))
    trials = draw_params(LS.SENTIMENT_SPACE, n_trials, seed)
    study = f"sentiment-v{STORE_VERSION}-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}"
    results, models = [], []
    features, blocks = _prepare(rows)
    for i, p in enumerate(trials):
        model, _ = LS.fit_prepared(features, blocks, p)
        m = _test_metrics(model, rows).first()
        results.append((study, i, {k: str(v) for k, v in sorted(p.items())},
                        float(m.accuracy), float(m.precision), float(m.recall), float(m.f1)))
        models.append(model)
    blocks.unpersist()
    table = spark.createDataFrame(results, "study string, trial int, params map<string,string>, "
                                           "accuracy double, precision double, recall double, f1 double")
    best = max(range(len(results)), key=lambda i: (results[i][3], -i))
    table = table.withColumn("best", F.col("trial") == F.lit(best))
    tags = F.array(F.lit("perceptron"), F.lit("text"))
    table.withColumn("tags", tags).write.mode("append").partitionBy("study").parquet(ctx.lasting_path("sentiment_trials"))
    root = ctx.lasting_path("sentiment_model")
    _save(ctx, models[best], f"{root}/{study}")
    saved.publish(spark, root, study)
    return table


def classified(ctx: Context, articles: DataFrame) -> DataFrame:
    """``articles`` with the saved final model's ``probability`` and class; the search runs first if none was ever saved.

    Texts are encoded with the vocabulary saved beside the model, so a newer one changes nothing.
    """
    root = ctx.lasting_path("sentiment_model")
    if saved.published(ctx.spark, root) is None:
        sentiment_optimize(ctx.spark, ctx.location)
    path = saved.published(ctx.spark, root)
    tokens = C.encode_tokens(articles, ctx.spark.read.parquet(f"{path}/vocabulary"))
    return LS.score(PipelineModel.load(f"{path}/model"), tokens)


def sentiment_predict(spark: SparkSession, location: str) -> DataFrame:
    """Score the later articles with the saved model and join the daily mean class to the prices."""
    ctx = context(spark, location)
    later = corpus_split_table(ctx).where(F.col("part") == "predict")
    classes = classified(ctx, later).select("news_url", F.col("predicted").alias("cls"))
    arts = article_table(ctx).select("ticker", "news_url", "date")
    daily = arts.join(classes, "news_url").groupBy("ticker", "date").agg(
        F.avg(F.col("cls").cast("double")).alias("polarity"))
    prices = with_ticker(ctx, processed_daily_table(ctx))
    table = prices.join(daily, ["ticker", "date"]).select("asset_id", "date", *METRIC_COLUMNS, "polarity")
    return ctx.write("modelling_scored", table)


def sentiment_model_drift(spark: SparkSession, location: str) -> DataFrame:
    """Per month of the later articles, how far the saved model's classes agree with the provider's labels.

    A falling accuracy, or shares that drift apart, says that the model should be
    trained anew before its classes replace the labels.
    """
    ctx = context(spark, location)
    labelled = corpus_split_table(ctx).where((F.col("part") == "predict") & F.col("polarity").isNotNull())
    return classified(ctx, labelled).groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("polarity").cast("double")).alias("provider_share"),
        F.avg(F.col("predicted").cast("double")).alias("model_share"),
        F.avg((F.col("predicted") == F.col("polarity")).cast("double")).alias("accuracy"))


def undersample_nearmiss(spark: SparkSession, location: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """The fitting articles balanced by NearMiss-1 on their 200 token ids.

    The fitting rows are the labelled training articles outside the seeded
    ten-percent test set. Every article of the smaller polarity class is
    kept; of the larger class, as many articles are kept as the smaller one
    has: those whose mean Euclidean distance to their ``k`` nearest
    smaller-class articles is lowest (ties by link). The nearest-neighbour
    search is exact and banded, so it never pairs every row with every row.
    """
    ctx = context(spark, location)
    tokens = token_table(ctx).where((F.col("part") == "train") & F.col("polarity").isNotNull())
    fit = C.shuffled_split(tokens, seed=seed).where(F.col("role") == "fit") \
           .select("news_url", "polarity", "tokens")
    rows = ctx.write(f"nearmiss_input/seed={seed}", fit)
    balanced = nearmiss_undersample(rows, "news_url", "tokens", "polarity", k=k)
    return balanced.select("news_url", "polarity", "nearest_mean", "tokens")
