"""Study results: the sweep's summary table and its analyses.

A study result is one search run: asset, model family, look-back, sentiment
arm, horizon and the winning error. The analyses compare configurations and
sentiment arms; all run as grouped aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.numeric import nan_to_null
from tidecast.operators.stats import equal_width_bin

CONFIG = ["predicted_days", "time_steps", "model_type", "sentiment"]


def normalize_results(results: DataFrame) -> DataFrame:
    """Copies once; model upper-cased and trimmed; sentiment yes/no as boolean; NaN error as null."""
    s = F.lower(F.trim("sentiment"))
    return results.dropDuplicates(["study"]).select(
        "study", "asset_id", F.upper(F.trim("model_type")).alias("model_type"), "time_steps",
        F.when(s == "yes", True).when(s == "no", False).alias("sentiment"),
        "predicted_days", nan_to_null("mape").alias("mape"))


def usable(results: DataFrame, need_sentiment: bool = True) -> DataFrame:
    cond = F.col("mape").isNotNull()
    if need_sentiment:
        cond = cond & F.col("sentiment").isNotNull()
    return results.where(cond)


def best_per_config(results: DataFrame) -> DataFrame:
    """Lowest error per asset and configuration, ties to the smaller study, with the group size."""
    keys = ["asset_id", "predicted_days", "time_steps", "model_type", "sentiment"]
    best = usable(results).groupBy(*keys).agg(F.min(F.struct("mape", "study")).alias("_b"),
                                              F.count(F.lit(1)).alias("n"))
    return best.select(*keys, F.col("_b.study").alias("study"), F.col("_b.mape").alias("mape"), "n")


def compare_configs(results: DataFrame) -> DataFrame:
    """Mean, sample spread and best error per configuration; gain of sentiment over its twin."""
    stats = usable(results).groupBy(*CONFIG).agg(
        F.count(F.lit(1)).alias("n"), F.avg("mape").alias("mean_mape"),
        F.stddev_samp("mape").alias("sd_mape"), F.min("mape").alias("min_mape"))
    twin = Window.partitionBy("predicted_days", "time_steps", "model_type")
    without = F.max(F.when(~F.col("sentiment"), F.col("mean_mape"))).over(twin)
    return stats.withColumn("gain", F.when(F.col("sentiment"), without - F.col("mean_mape")))


def grouped_histogram(results: DataFrame, bins: int = 20,
                      by: Sequence[str] = ("time_steps", "predicted_days", "model_type", "sentiment")) -> DataFrame:
    """Counts in ``bins`` shared equal-width bins of the error, per group (null is a group)."""
    rows = usable(results, need_sentiment=False)
    lo = rows.select(F.min("mape")).scalar()
    hi = rows.select(F.max("mape")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(equal_width_bin(F.col("mape"), lo, width, bins))
    counted = rows.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*by, F.col("bin").cast("int").alias("bin"),
                          (lo + (F.col("bin") - 1) * width).alias("lower"),
                          (lo + F.col("bin") * width).alias("upper"), "n")


# exp(-z*z/2) is exactly 0.0 in double precision beyond this many bandwidths,
# so grid points farther than that from a point receive nothing from it.
KERNEL_REACH = math.sqrt(2 * 746.0)


def kernel_density(results: DataFrame, points: int = 500, by: str = "sentiment") -> DataFrame:
    """Gaussian kernel density of the error on an even grid, per arm; Scott bandwidth.

    Each error adds its kernel only to the grid points within reach (at most
    ``points`` per error), and the sums are combined map side, so the work
    grows linearly with the rows and never pairs rows with each other.
    """
    rows = usable(results).select(by, "mape")
    stats = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("mape").alias("_sd"),
                                 F.min("mape").alias("_lo"), F.max("mape").alias("_hi"))
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))) \
                 .where((F.col("_n") >= 2) & (F.col("_h") > 0)) \
                 .withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
    # one row per arm: a broadcast of a handful of rows
    joined = rows.join(F.broadcast(stats), by)
    reach = F.col("_h") * F.lit(KERNEL_REACH)
    first = F.greatest(F.ceil((F.col("mape") - reach - F.col("_lo")) / F.col("_step")) + 1, F.lit(1))
    last = F.least(F.floor((F.col("mape") + reach - F.col("_lo")) / F.col("_step")) + 1, F.lit(points))
    spread = joined.select(by, "mape", "_n", "_h", "_lo", "_step",
                           F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
    x = F.col("_lo") + (F.col("point") - 1) * F.col("_step")
    z = (x - F.col("mape")) / F.col("_h")
    kernel = F.exp(-z * z / 2) / F.lit(math.sqrt(2 * math.pi))
    sums = spread.groupBy(by, "point").agg(F.sum(kernel).alias("_s"))
    grid = stats.select(by, "_n", "_h", "_lo", "_step",
                        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    dens = grid.join(sums, [by, "point"], "left")
    return dens.select(by, F.col("point").cast("int").alias("point"),
                       (F.col("_lo") + (F.col("point") - 1) * F.col("_step")).alias("x"),
                       (F.coalesce(F.col("_s"), F.lit(0.0)) / (F.col("_n") * F.col("_h"))).alias("density"))


def moments(results: DataFrame) -> DataFrame:
    """Mean error and one population standard deviation either side, per model and arm."""
    st = usable(results, need_sentiment=False).groupBy("model_type", "sentiment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mape").alias("mean"), F.stddev_pop("mape").alias("sd"))
    return st.select("model_type", "sentiment", "n", "mean", "sd",
                     (F.col("mean") - F.col("sd")).alias("lower"), (F.col("mean") + F.col("sd")).alias("upper"))


def quantiles_approx(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile per model and arm from a mergeable quantile sketch.

    With ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    q = usable(results, need_sentiment=False).groupBy("model_type", "sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mape", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select("model_type", "sentiment", "n", F.col("_q")[0].alias("q10"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))


def sentiment_pairs(best: DataFrame) -> DataFrame:
    """Each configuration's best with-sentiment error beside its twin without."""
    keys = ["asset_id", "predicted_days", "time_steps", "model_type"]
    paired = best.groupBy(*keys).agg(
        F.max(F.when(F.col("sentiment"), F.col("mape"))).alias("mape_with"),
        F.max(F.when(~F.col("sentiment"), F.col("mape"))).alias("mape_without"),
        F.count_if(F.col("sentiment")).alias("_w"), F.count_if(~F.col("sentiment")).alias("_wo"))
    return paired.where((F.col("_w") > 0) & (F.col("_wo") > 0)).select(
        *keys, "mape_with", "mape_without", (F.col("mape_with") < F.col("mape_without")).alias("improved"))
