"""The trial log: de-duplication, winners, checkpoints and flattened views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_trials(trials: DataFrame) -> DataFrame:
    """Rows logged twice are exact copies; keep one per trial_id."""
    return trials.dropDuplicates(["trial_id"])


def objective(task_col: str = "task"):
    """(metric name, sign): lowest MAPE for regression, highest accuracy otherwise."""
    is_reg = F.col(task_col) == "regression"
    value = F.when(is_reg, F.try_element_at("metrics", F.lit("mape"))) \
             .otherwise(F.try_element_at("metrics", F.lit("accuracy")))
    return value, F.when(is_reg, value).otherwise(-value)


def best_trial(trials: DataFrame) -> DataFrame:
    """Per study, the complete trial with the best objective; ties to smaller trial, then trial_id."""
    t = distinct_trials(trials)
    value, score = objective()
    complete = F.col("state") == "COMPLETE"
    candidate = complete & value.isNotNull() & ~F.isnan(value)
    ranked = t.select("study", "trial_id", "trial", "task", complete.alias("_complete"),
                      F.when(candidate, F.struct(score.alias("_score"), F.col("trial"), F.col("trial_id"),
                                                 F.col("task"), value.alias("value"))).alias("_c"))
    best = ranked.groupBy("study").agg(F.min("_c").alias("_w"),
                                       F.count_if("_complete").alias("n_complete"))
    return best.where(F.col("_w").isNotNull()).select(
        "study", F.col("_w.trial_id").alias("trial_id"), F.col("_w.trial").alias("trial"),
        F.col("_w.task").alias("task"), F.col("_w.value").alias("value"), "n_complete")


def select_checkpoint(trials: DataFrame) -> DataFrame:
    """Per trial, the history entry with the lowest validation loss (ties to the earlier epoch).

    Evaluated inside each row's history array, so no row is exploded or shuffled.
    """
    t = distinct_trials(trials).where(F.size("history") > 0)
    entries = F.transform("history", lambda h: F.struct(
        h["val_loss"].alias("val_loss"), h["epoch"].alias("epoch"), h["loss"].alias("loss"),
        h["val_accuracy"].alias("val_accuracy")))
    valid = F.filter(entries, lambda e: e["val_loss"].isNotNull() & ~F.isnan(e["val_loss"]))
    best = t.select("trial_id", F.array_min(valid).alias("_b"), F.size("history").alias("n_epochs"))
    return best.where(F.col("_b").isNotNull()).select(
        "trial_id", F.col("_b.epoch").alias("epoch"), F.col("_b.loss").alias("loss"),
        F.col("_b.val_loss").alias("val_loss"), F.col("_b.val_accuracy").alias("val_accuracy"),
        F.col("n_epochs").cast("int").alias("n_epochs"))


def trial_parameters(trials: DataFrame) -> DataFrame:
    """One row per trial and drawn parameter."""
    t = distinct_trials(trials)
    return t.select("trial_id", "study", "trial", "state", F.explode("params").alias("name", "value"))


def trial_metrics(trials: DataFrame) -> DataFrame:
    """One row per trial and recorded metric, with the model tag and sentiment arm."""
    t = distinct_trials(trials)
    return t.select("trial_id", "study", "task",
                    F.try_element_at("tags", F.lit(1)).alias("model"),
                    F.coalesce(F.array_contains("tags", "with-sent"), F.lit(False)).alias("with_sent"),
                    F.explode("metrics").alias("name", "value"))
