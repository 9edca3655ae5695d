"""Jobs over the trial log of the parameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import trials as TR
from tidecast.plans.context import context


def best_trial(spark: SparkSession, location: str) -> DataFrame:
    """The winning trial per study; recorded as each study's final model."""
    ctx = context(spark, location)
    winners = TR.best_trial(ctx.tables.trials)
    return ctx.write("final_models", winners)


def select_checkpoint(spark: SparkSession, location: str) -> DataFrame:
    """The kept epoch of each trial: lowest validation loss, ties to the earlier epoch."""
    return TR.select_checkpoint(context(spark, location).tables.trials)


def trial_parameters(spark: SparkSession, location: str) -> DataFrame:
    """One row per trial and parameter; appended to the trial log stored by study.

    Re-running replaces the studies it covers (dynamic partition overwrite),
    so the log never holds a trial twice.
    """
    ctx = context(spark, location)
    flat = TR.trial_parameters(ctx.tables.trials)
    (flat.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("study").parquet(ctx.path("trial_log")))
    return flat


def trial_metrics(spark: SparkSession, location: str) -> DataFrame:
    """One row per trial and metric, with the model tag and sentiment arm."""
    return TR.trial_metrics(context(spark, location).tables.trials)


# ---------------------------------------------------------------- reference SQL

_TRIALS = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trial_id) AS _rn FROM trials) WHERE _rn = 1"

BEST_TRIAL_SQL = f"""
WITH t AS ({_TRIALS}),
c AS (SELECT study, trial_id, trial, task,
             CASE WHEN task = 'regression' THEN metrics['mape'] ELSE metrics['accuracy'] END AS value
      FROM t WHERE state = 'COMPLETE'),
k AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY
             CASE WHEN task = 'regression' THEN value ELSE -value END, trial, trial_id) AS rn
      FROM c WHERE value IS NOT NULL AND NOT isnan(value)),
n AS (SELECT study, count(*) FILTER (WHERE state = 'COMPLETE') AS n_complete FROM t GROUP BY study)
SELECT k.study, k.trial_id, k.trial, k.task, k.value, n.n_complete FROM k JOIN n USING (study) WHERE rn = 1
"""

SELECT_CHECKPOINT_SQL = f"""
WITH t AS ({_TRIALS}),
h AS (SELECT trial_id, len(history) AS n_epochs, unnest(history) AS e FROM t WHERE len(history) > 0),
k AS (SELECT trial_id, n_epochs, e.epoch AS epoch, e.loss AS loss, e.val_loss AS val_loss,
             e.val_accuracy AS val_accuracy,
             row_number() OVER (PARTITION BY trial_id ORDER BY e.val_loss, e.epoch) AS rn
      FROM h WHERE e.val_loss IS NOT NULL AND NOT isnan(e.val_loss))
SELECT trial_id, epoch, loss, val_loss, val_accuracy, CAST(n_epochs AS INTEGER) AS n_epochs FROM k WHERE rn = 1
"""

TRIAL_PARAMETERS_SQL = f"""
WITH t AS ({_TRIALS}),
e AS (SELECT trial_id, study, trial, state, unnest(map_entries(params)) AS kv FROM t)
SELECT trial_id, study, trial, state, kv.key AS name, kv.value AS value FROM e
"""

TRIAL_METRICS_SQL = f"""
WITH t AS ({_TRIALS}),
e AS (SELECT trial_id, study, task, tags[1] AS model, coalesce(list_contains(tags, 'with-sent'), false) AS with_sent,
             unnest(map_entries(metrics)) AS kv FROM t WHERE metrics IS NOT NULL)
SELECT trial_id, study, task, model, with_sent, kv.key AS name, kv.value AS value FROM e
"""
