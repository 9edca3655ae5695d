"""Forecast evaluation, grouped by trial (or any ``by`` columns) in one job.

Every metric is an aggregation over hold-out rows; per-trial curves use
windows partitioned by trial, and a trial holds only its P test rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.numeric import abs_pct_error, log_cosh, safe_ratio

PROBABILITY_EPSILON = 1e-7


def mape(df: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n usable rows and 100 * mean |y - p| / max(|y|, 1e-7); null when no row is usable."""
    usable = F.col(actual).isNotNull() & F.col(predicted).isNotNull()
    return df.groupBy(*by).agg(
        F.count_if(usable).alias("n"),
        F.avg(F.when(usable, abs_pct_error(actual, predicted))).alias("mape"))


def predicted_class(probability: str = "probability", threshold: float = 0.5):
    """Class 1 when the probability is strictly above the threshold."""
    return (F.col(probability) > F.lit(threshold)).cast("int")


def confusion(df: DataFrame, by: Sequence[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    y, p = F.col(label), F.col(predicted)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"))


def binary_metrics(df: DataFrame, by: Sequence[str], label: str = "label",
                   predicted: str = "predicted") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    c = confusion(df, by, label, predicted)
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(*by, "n",
                    safe_ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    safe_ratio(2 * precision * recall, precision + recall).alias("f1"))


def classification_report(df: DataFrame, by: Sequence[str], label: str = "label",
                          predicted: str = "predicted") -> DataFrame:
    """Per class 0 and 1: precision, recall, F1, support; then macro and weighted means."""
    c = confusion(df, by, label, predicted)

    def scores(tp, fp, fn):
        p = safe_ratio(tp, tp + fp)
        r = safe_ratio(tp, tp + fn)
        return p, r, safe_ratio(2 * p * r, p + r)

    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1, f1 = scores(tp, fp, fn)
    p0, r0, f0 = scores(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp

    def weighted(a0, a1):
        return safe_ratio(a0 * s0 + a1 * s1, n)

    def row(name, precision, recall, f1_score, support):
        return F.struct(F.lit(name).alias("class"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_score.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n))
    return c.select(*by, F.inline(rows))


def losses(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """MSE and log-cosh of prices, binary cross-entropy of probabilities; null without usable rows."""
    reg = F.col("task") == "regression"
    cls = F.col("task") == "classification"
    e = F.col("actual") - F.col("predicted")
    reg_ok = reg & F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    p = F.least(F.greatest(F.col("probability"), F.lit(PROBABILITY_EPSILON)), F.lit(1 - PROBABILITY_EPSILON))
    y = F.col("label")
    cls_ok = cls & F.col("probability").isNotNull() & y.isNotNull()
    bce = -(y * F.log(p) + (F.lit(1) - y) * F.log(F.lit(1) - p))
    return df.groupBy(*by).agg(
        F.min("task").alias("task"),
        F.avg(F.when(reg_ok, e * e)).alias("mse"),
        F.avg(F.when(reg_ok, log_cosh(e))).alias("logcosh"),
        F.avg(F.when(cls_ok, bce)).alias("bce"))


def roc_curve(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "probability") -> DataFrame:
    """Points (threshold, fpr, tpr) per distinct score, descending, after a point 0 at the origin.

    Rates are null when the class they divide by is absent. Cumulative counts
    run in a window partitioned by ``by``; a trial's rows are its test rows.
    """
    by = list(by)
    per_score = df.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    w = Window.partitionBy(*by).orderBy(F.col("threshold").desc())
    total = Window.partitionBy(*by)
    points = per_score.select(
        *by,
        F.row_number().over(w).cast("int").alias("point"),
        "threshold",
        F.sum("_pos").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_tp"),
        F.sum("_neg").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_fp"),
        F.sum("_pos").over(total).alias("_p"),
        F.sum("_neg").over(total).alias("_n"))
    origin = points.where(F.col("point") == 1).select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("_tp"), F.lit(0).cast("long").alias("_fp"), "_p", "_n")
    curve = points.unionByName(origin)
    return curve.select(*by, "point", "threshold",
                        F.try_divide(F.col("_fp"), F.col("_n")).cast("double").alias("fpr"),
                        F.try_divide(F.col("_tp"), F.col("_p")).cast("double").alias("tpr"))


def roc_auc(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trapezoid area under each curve; null when a class is absent."""
    w = Window.partitionBy(*by).orderBy("point")
    steps = curve.select(*by, "fpr", "tpr",
                         F.lag("fpr").over(w).alias("_f0"), F.lag("tpr").over(w).alias("_t0"))
    area = (F.col("fpr") - F.col("_f0")) * (F.col("tpr") + F.col("_t0")) / 2
    return steps.groupBy(*by).agg(
        F.when(F.count_if(F.col("fpr").isNull() | F.col("tpr").isNull()) > 0, F.lit(None))
         .otherwise(F.sum(F.coalesce(area, F.lit(0.0)))).cast("double").alias("auc"))
