"""Jobs over the sweep's study results: one row per search run and its best error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import studies as S
from tidecast.plans.context import context


def _results(spark: SparkSession, location: str) -> DataFrame:
    return S.normalize_results(context(spark, location).tables.study_results)


def read_study_results(spark: SparkSession, location: str) -> DataFrame:
    """Study results with copies removed, labels normalised and NaN errors as null."""
    return _results(spark, location)


def best_per_config(spark: SparkSession, location: str) -> DataFrame:
    """The lowest-error study per asset and configuration."""
    return S.best_per_config(_results(spark, location))


def compare_configs(spark: SparkSession, location: str) -> DataFrame:
    """Mean, spread and best error per configuration, and the gain from sentiment."""
    return S.compare_configs(_results(spark, location))


def mape_grouped_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Error counts in 20 shared bins per look-back, horizon, model and arm."""
    return S.grouped_histogram(_results(spark, location))


def mape_kernel_density(spark: SparkSession, location: str) -> DataFrame:
    """Gaussian kernel density of the error on 500 grid points per sentiment arm."""
    return S.kernel_density(_results(spark, location))


def mape_moments(spark: SparkSession, location: str) -> DataFrame:
    """Mean error with a one-standard-deviation band per model and arm."""
    return S.moments(_results(spark, location))


def mape_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate error deciles (10th, 50th, 90th) per model and arm."""
    return S.quantiles_approx(_results(spark, location))


def study_sentiment_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Best errors with and without sentiment side by side per asset and configuration."""
    return S.sentiment_pairs(S.best_per_config(_results(spark, location)))


# ---------------------------------------------------------------- reference SQL

READ_STUDY_RESULTS_SQL = """
SELECT DISTINCT study, asset_id, upper(trim(model_type)) AS model_type, time_steps,
       CASE lower(trim(sentiment)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS sentiment,
       predicted_days, CASE WHEN isnan(mape) THEN NULL ELSE mape END AS mape
FROM study_results
"""

BEST_PER_CONFIG_SQL = f"""
WITH r AS ({READ_STUDY_RESULTS_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY asset_id, predicted_days, time_steps, model_type, sentiment
                                   ORDER BY mape, study) AS rn,
             count(*) OVER (PARTITION BY asset_id, predicted_days, time_steps, model_type, sentiment) AS n
      FROM r WHERE mape IS NOT NULL AND sentiment IS NOT NULL)
SELECT asset_id, predicted_days, time_steps, model_type, sentiment, study, mape, n FROM k WHERE rn = 1
"""

COMPARE_CONFIGS_SQL = f"""
WITH r AS ({READ_STUDY_RESULTS_SQL}),
s AS (SELECT predicted_days, time_steps, model_type, sentiment, count(*) AS n, avg(mape) AS mean_mape,
             stddev_samp(mape) AS sd_mape, min(mape) AS min_mape
      FROM r WHERE mape IS NOT NULL AND sentiment IS NOT NULL GROUP BY ALL)
SELECT s.*, CASE WHEN s.sentiment THEN o.mean_mape - s.mean_mape END AS gain
FROM s LEFT JOIN s o ON o.predicted_days = s.predicted_days AND o.time_steps = s.time_steps
  AND o.model_type = s.model_type AND NOT o.sentiment
"""

MAPE_GROUPED_HISTOGRAM_SQL = f"""
WITH r AS (SELECT * FROM ({READ_STUDY_RESULTS_SQL}) WHERE mape IS NOT NULL),
e AS (SELECT min(mape) AS lo, max(mape) AS hi, (max(mape) - min(mape)) / 20 AS w FROM r),
b AS (SELECT CAST(g.b AS INTEGER) AS bin, lo + (g.b - 1) * w AS lower, lo + g.b * w AS upper, lo, hi
      FROM e, (SELECT unnest(range(1, 21)) AS b) g)
SELECT r.time_steps, r.predicted_days, r.model_type, r.sentiment, b.bin, b.lower, b.upper, count(*) AS n
FROM r JOIN b ON (b.hi = b.lo AND b.bin = 1)
  OR (b.hi > b.lo AND r.mape >= b.lower AND (r.mape < b.upper OR (b.bin = 20 AND r.mape <= b.hi)))
GROUP BY ALL
"""

MAPE_KERNEL_DENSITY_SQL = f"""
WITH r AS (SELECT sentiment, mape FROM ({READ_STUDY_RESULTS_SQL}) WHERE mape IS NOT NULL AND sentiment IS NOT NULL),
s AS (SELECT sentiment, count(*) AS n, stddev_samp(mape) * pow(count(*), -0.2) AS h,
             min(mape) AS lo, max(mape) AS hi FROM r GROUP BY sentiment),
g AS (SELECT sentiment, n, h, CAST(p.k AS INTEGER) AS point, lo + (p.k - 1) * (hi - lo) / 499 AS x
      FROM s, (SELECT unnest(range(1, 501)) AS k) p WHERE n >= 2 AND h > 0)
SELECT g.sentiment, g.point, g.x,
       sum(exp(-pow((g.x - r.mape) / g.h, 2) / 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN r USING (sentiment) GROUP BY g.sentiment, g.point, g.x, g.n, g.h
"""

MAPE_MOMENTS_SQL = f"""
WITH r AS (SELECT * FROM ({READ_STUDY_RESULTS_SQL}) WHERE mape IS NOT NULL)
SELECT model_type, sentiment, count(*) AS n, avg(mape) AS mean, stddev_pop(mape) AS sd,
       avg(mape) - stddev_pop(mape) AS lower, avg(mape) + stddev_pop(mape) AS upper
FROM r GROUP BY model_type, sentiment
"""

STUDY_SENTIMENT_PAIRS_SQL = f"""
WITH b AS ({BEST_PER_CONFIG_SQL})
SELECT w.asset_id, w.predicted_days, w.time_steps, w.model_type, w.mape AS mape_with, o.mape AS mape_without,
       w.mape < o.mape AS improved
FROM b w JOIN b o ON w.asset_id = o.asset_id AND w.predicted_days = o.predicted_days
  AND w.time_steps = o.time_steps AND w.model_type = o.model_type AND w.sentiment AND NOT o.sentiment
"""
