"""Metric feed ingest: normalise, validate, de-duplicate and merge readings.

A reading is keyed by (asset_id, metric, ts). Feeds deliver some readings
again, either as exact copies or later with a corrected value; the latest
``loaded_at`` wins, then the larger value with nulls lowest, then the smaller
feed file. These rules are written once here as a sort key so that ingest,
upsert and streaming agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import utc_day
from tidecast.functions.numeric import nan_to_null

READING_KEY = ["asset_id", "metric", "ts"]
# A task sorts about this many readings, however large the feed is.
READINGS_PER_TASK = 250_000


def normalize_metric(col: Column | str) -> Column:
    """Metric name trimmed and lower-cased, as the catalogue spells it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def clean_readings(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Readings of catalogued ``metrics``, metric normalised and NaN as null.

    The catalogue is a fixed list of a few names, so the filter is an
    ``isin`` evaluated in the scan stage; the feed table is never joined or
    shuffled for it.
    """
    normalized = readings.withColumn("metric", normalize_metric("metric")) \
                         .withColumn("value", nan_to_null("value"))
    return normalized.where(F.col("metric").isin(*metrics))


def feed_tasks(readings: DataFrame) -> int:
    """How many tasks to spread what is made of ``readings`` over."""
    return max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(readings.count() / READINGS_PER_TASK))


def readings_by_day(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Clean readings with their UTC ``date``, clustered by asset and date.

    A hot asset spreads over as many tasks as it has days.
    """
    dated = clean_readings(readings, metrics).withColumn("date", utc_day("ts"))
    return dated.repartition(feed_tasks(readings), "asset_id", "date")


def latest_readings(readings: DataFrame, keep: tuple[str, ...] = ("value",)) -> DataFrame:
    """One row per reading key: the winning delivery.

    Implemented as a grouped ``max`` of a struct, which Spark combines map
    side before the shuffle, so repeated deliveries of a hot key never meet
    in one task as raw rows.
    """
    extra = [c for c in keep if c not in ("value", "loaded_at")]
    best = F.max(F.struct(
        F.col("loaded_at"),
        F.col("value").isNotNull().alias("has_value"),
        F.col("value"),
        *[F.col(c) for c in extra],
    )).alias("_best")
    out = readings.groupBy(*READING_KEY).agg(best)
    cols = [F.col(k) for k in READING_KEY] + [F.col("_best.value").alias("value"),
                                               F.col("_best.loaded_at").alias("loaded_at")]
    cols += [F.col(f"_best.{c}").alias(c) for c in extra]
    return out.select(*cols)


def daily_metric_means(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Mean of each asset's metric per UTC day, over de-duplicated readings.

    Output: asset_id, metric, date, value_mean, n_readings. Readings are
    clustered once by (asset_id, date); the de-duplication, the daily mean and
    laying a day's metrics side by side then run without another shuffle.
    """
    winners = readings_by_day(readings, metrics).groupBy("asset_id", "metric", "date", "ts").agg(
        F.max(F.struct(F.col("loaded_at"), F.col("value").isNotNull().alias("has_value"),
                       F.col("value"))).alias("_best"))
    return winners.groupBy("asset_id", "metric", "date").agg(
        F.avg("_best.value").alias("value_mean"),
        F.count(F.lit(1)).alias("n_readings"))


def validate_feed(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Every delivered row with one reason: the quarantine of the price ingest.

    Reasons, first match wins: unknown_metric, duplicate (an exact repeat of
    key, loaded_at and value, all but one), superseded (another delivery of
    the key wins), missing_value, ok. Each known key keeps exactly one row
    that is 'ok' or 'missing_value'. Windows run per reading key, which is
    small even for a hot asset.
    """
    rows = (readings
            .withColumn("_metric", normalize_metric("metric"))
            .withColumn("_value", nan_to_null("value")))
    rows = rows.withColumn("_known", F.col("_metric").isin(*metrics))
    # Both windows cluster on the reading key, so they share one shuffle.
    # rank() gives every delivery tied with the winner rank 1; those ties are
    # exact repeats of one another, and the copy numbered 1 among them is the
    # one that stays, so each known key keeps exactly one row.
    rank = Window.partitionBy("asset_id", "_metric", "ts").orderBy(
        F.col("loaded_at").desc(), F.col("_value").desc_nulls_last())
    copy = Window.partitionBy("asset_id", "_metric", "ts", "loaded_at", "_value").orderBy(
        F.col("feed_file"), F.col("metric"))
    rows = rows.withColumn("_rank", F.rank().over(rank)) \
               .withColumn("_copy", F.row_number().over(copy))
    reason = (F.when(~F.col("_known"), "unknown_metric")
              .when(F.col("_copy") > 1, "duplicate")
              .when(F.col("_rank") > 1, "superseded")
              .when(F.col("_value").isNull(), "missing_value")
              .otherwise("ok"))
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_micros("ts")) / F.lit(86_400_000_000)).cast("int")
    return rows.select("asset_id", "metric", "ts", "value", "feed_file", "loaded_at",
                       reason.alias("reason"), lag.alias("lag_days"))


def upsert_readings(current: DataFrame | None, batch: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Merge one batch of feed rows into the table of current readings.

    The winner of a key is the row with the latest loaded_at, then the larger
    value (nulls lowest), then the smaller feed_file. That is a total order,
    so the merge is associative and idempotent: the result does not depend
    on batching and re-applying a batch changes nothing. Rows are clustered
    once by key; both aggregation steps then run in place.
    """
    cols = ["asset_id", "metric", "ts", "value", "loaded_at", "feed_file"]
    incoming = clean_readings(batch, metrics).select(*cols)
    rows = incoming if current is None else current.select(*cols).unionByName(incoming)
    order = F.struct(F.col("loaded_at"), F.col("value").isNotNull().alias("has_value"),
                     F.col("value"))
    # Smallest feed file per (key, order), then the largest order per key:
    # after the first step each order has exactly one feed file.
    per_order = (rows.repartition(*READING_KEY)
                 .withColumn("_order", order)
                 .groupBy(*READING_KEY, "_order").agg(F.min("feed_file").alias("feed_file")))
    final = per_order.groupBy(*READING_KEY).agg(
        F.max(F.struct("_order", "feed_file")).alias("_w"))
    return final.select(*READING_KEY,
                        F.col("_w._order.value").alias("value"),
                        F.col("_w._order.loaded_at").alias("loaded_at"),
                        F.col("_w.feed_file").alias("feed_file"))


def backfill_merge(base: DataFrame, patch: DataFrame,
                   cols: tuple[str, ...] = ("asset_id", "metric", "ts", "value")) -> DataFrame:
    """Outer merge of patch rows into base rows on all shared columns.

    Nulls match nulls. A tuple held m times in base and n times in patch
    appears m*n times when both are positive, otherwise m or n times, which
    is what an outer merge on every column yields. Both sides are counted in
    one grouped pass and the repeats produced by ``explode``, so there is no
    many-to-many join.
    """
    names = list(cols)
    both = base.select(*names, F.lit(True).alias("_base")).unionByName(patch.select(*names, F.lit(False).alias("_base")))
    merged = both.groupBy(*names).agg(
        (F.greatest(F.count_if("_base"), F.lit(1)) * F.greatest(F.count_if(~F.col("_base")), F.lit(1))).alias("_times"))
    return merged.select(*names, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_k")) \
                 .drop("_k")
