"""Evaluation of the hold-out forecasts that search trials wrote.

``forecasts`` holds, per trial, its P test predictions: prices for
regression trials, probabilities of a rise and the actual direction for
classification trials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.numeric import abs_pct_error
from tidecast.operators import evaluation as E
from tidecast.plans.context import context


def _regression(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).tables.forecasts.where(F.col("task") == "regression")


def _classification(spark: SparkSession, location: str) -> DataFrame:
    f = context(spark, location).tables.forecasts
    return f.where((F.col("task") == "classification") & F.col("probability").isNotNull()
                   & F.col("label").isNotNull()).withColumn("predicted", E.predicted_class())


def forecast_mape(spark: SparkSession, location: str) -> DataFrame:
    """Hold-out MAPE per regression trial, in price units."""
    return E.mape(_regression(spark, location), ["trial_id"])


def forecast_binary_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 per classification trial."""
    return E.binary_metrics(_classification(spark, location), ["trial_id"])


def forecast_losses(spark: SparkSession, location: str) -> DataFrame:
    """MSE and log-cosh (prices) or binary cross-entropy (directions) per trial."""
    return E.losses(context(spark, location).tables.forecasts, ["trial_id"])


def classification_report(spark: SparkSession, location: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means, per trial."""
    return E.classification_report(_classification(spark, location), ["trial_id"])


def roc_curve(spark: SparkSession, location: str) -> DataFrame:
    """ROC points per classification trial, from the origin through every distinct probability."""
    return E.roc_curve(_classification(spark, location), ["trial_id"])


def roc_auc(spark: SparkSession, location: str) -> DataFrame:
    """Trapezoid area under each classification trial's ROC curve."""
    return E.roc_auc(roc_curve(spark, location), ["trial_id"])


def forecast_table(spark: SparkSession, location: str) -> DataFrame:
    """Regression forecasts with the per-step percentage error and the trial's MAPE beside them."""
    f = _regression(spark, location)
    ape = F.when(F.col("actual").isNotNull() & F.col("predicted").isNotNull(),
                 abs_pct_error("actual", "predicted"))
    return f.select("forecast_id", "trial_id", "asset_id", "step", "target_date", "actual", "predicted",
                    ape.alias("ape")) \
            .withColumn("trial_mape", F.avg("ape").over(Window.partitionBy("trial_id")))


# ---------------------------------------------------------------- reference SQL

FORECAST_MAPE_SQL = """
SELECT trial_id, count(*) FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL) AS n,
       avg(100 * abs(actual - predicted) / greatest(abs(actual), 1e-7))
         FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL) AS mape
FROM forecasts WHERE task = 'regression' GROUP BY trial_id
"""

_CLS = """
SELECT trial_id, label, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS pred, probability
FROM forecasts WHERE task = 'classification' AND probability IS NOT NULL AND label IS NOT NULL
"""

_CONF = f"""
SELECT trial_id, count(*) AS n,
  count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn
FROM ({_CLS}) GROUP BY trial_id
"""

FORECAST_BINARY_METRICS_SQL = f"""
WITH c AS ({_CONF}),
m AS (SELECT trial_id, n, (tp + tn) / n AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT trial_id, n, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

FORECAST_LOSSES_SQL = """
SELECT trial_id, min(task) AS task,
  avg((actual - predicted) ^ 2) FILTER (WHERE task = 'regression' AND actual IS NOT NULL AND predicted IS NOT NULL) AS mse,
  avg(abs(actual - predicted) + ln(1 + exp(-2 * abs(actual - predicted))) - ln(2))
    FILTER (WHERE task = 'regression' AND actual IS NOT NULL AND predicted IS NOT NULL) AS logcosh,
  avg(-(label * ln(least(greatest(probability, 1e-7), 1 - 1e-7))
        + (1 - label) * ln(1 - least(greatest(probability, 1e-7), 1 - 1e-7))))
    FILTER (WHERE task = 'classification' AND probability IS NOT NULL AND label IS NOT NULL) AS bce
FROM forecasts GROUP BY trial_id
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_CONF}),
k AS (
  SELECT trial_id, n,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM k)
SELECT trial_id, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT trial_id, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT trial_id, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT trial_id, 'weighted', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
"""

ROC_CURVE_SQL = f"""
WITH c AS ({_CLS}),
s AS (SELECT trial_id, probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM c GROUP BY ALL),
p AS (SELECT trial_id, CAST(row_number() OVER (PARTITION BY trial_id ORDER BY threshold DESC) AS INTEGER) AS point,
             threshold,
             sum(pos) OVER (PARTITION BY trial_id ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (PARTITION BY trial_id ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(pos) OVER (PARTITION BY trial_id) AS np, sum(neg) OVER (PARTITION BY trial_id) AS nn FROM s),
a AS (SELECT trial_id, point, threshold, tp, fp, np, nn FROM p
      UNION ALL SELECT trial_id, 0, NULL, 0, 0, np, nn FROM p WHERE point = 1)
SELECT trial_id, point, threshold,
       CASE WHEN nn = 0 THEN NULL ELSE fp / nn END AS fpr, CASE WHEN np = 0 THEN NULL ELSE tp / np END AS tpr
FROM a
"""

ROC_AUC_SQL = f"""
WITH c AS ({_CLS}),
pairs AS (
  SELECT a.trial_id,
         avg(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0 END) AS auc
  FROM c a JOIN c b ON a.trial_id = b.trial_id AND a.label = 1 AND b.label = 0 GROUP BY a.trial_id)
SELECT t.trial_id, pairs.auc FROM (SELECT DISTINCT trial_id FROM c) t LEFT JOIN pairs USING (trial_id)
"""

FORECAST_TABLE_SQL = """
WITH f AS (
  SELECT forecast_id, trial_id, asset_id, step, target_date, actual, predicted,
         CASE WHEN actual IS NOT NULL AND predicted IS NOT NULL
              THEN 100 * abs(actual - predicted) / greatest(abs(actual), 1e-7) END AS ape
  FROM forecasts WHERE task = 'regression')
SELECT *, avg(ape) OVER (PARTITION BY trial_id) AS trial_mape FROM f
"""
