"""Incremental merge of feed batches into the table of current readings.

Feed rows arrive in batches (UTC days of ``loaded_at``). Each applied batch
writes a new version of the current-readings table and then appends a row
to a commit log; a version without a commit row does not exist. A stopped
run resumes after the last committed day, and re-applying a batch leaves the
table unchanged because the merge keeps a total-order winner per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.dates import utc_day
from tidecast.operators.feeds import upsert_readings
from tidecast.plans.context import context
from tidecast.sources.store import read_stored

CURRENT_COLUMNS = ["asset_id", "metric", "ts", "value", "loaded_at", "feed_file"]


class FeedMerge:
    """The current-readings table stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, metrics: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.metrics = metrics

    def _commits(self) -> DataFrame | None:
        return read_stored(self.spark, f"{self.root}/_commits")

    def last_commit(self) -> tuple[int, dt.date | None, int | None]:
        """(version, last applied day, digest of its rows); (0, None, None) before the first batch."""
        commits = self._commits()
        row = None if commits is None else commits.agg(F.max(F.struct("version", "through", "digest")).alias("c")).first().c
        return (0, None, None) if row is None else tuple(row)

    def current(self) -> DataFrame | None:
        version = self.last_commit()[0]
        if version == 0:
            return None
        return self.spark.read.parquet(f"{self.root}/v={version:06d}").select(*CURRENT_COLUMNS)

    def apply(self, batch: DataFrame, through: dt.date, digest: int | None = None) -> int:
        """Merge ``batch`` and commit it as applied through day ``through``, whose rows have this ``digest``."""
        version = self.last_commit()[0]
        merged = upsert_readings(self.current(), batch, self.metrics)
        target = version + 1
        merged.write.mode("overwrite").parquet(f"{self.root}/v={target:06d}")
        commit = self.spark.createDataFrame(
            [(target, through, digest, dt.datetime.now(dt.timezone.utc))],
            "version int, through date, digest long, committed_at timestamp")
        commit.write.mode("append").parquet(f"{self.root}/_commits")
        return target

    def run(self, readings: DataFrame, batch_days: int | None = None) -> DataFrame:
        """Apply every pending day of ``readings`` in day order, ``batch_days`` days per batch.

        The last committed day is applied again if its rows changed, as more can be
        delivered later on that day; merging a row twice changes nothing. Without new
        rows nothing is written.

        ``None`` applies the whole backlog as one batch; the result is the
        same for any batch size.
        """
        _, through, seen = self.last_commit()
        day = utc_day("loaded_at")
        pending = readings if through is None else readings.where(day >= F.lit(through))
        # a row for each day; repeated rows cancel out in the hashes' XOR, so they are counted too
        digest = F.xxhash64(F.bit_xor(F.xxhash64(*CURRENT_COLUMNS)), F.count(F.lit(1)))
        days = dict(pending.groupBy(day.alias("day")).agg(digest).collect())
        if days.get(through) == seen and through is not None:
            days.pop(through, None)
        if days:
            start, last = min(days), max(days)
            step = (last - start).days + 1 if batch_days is None else batch_days
            while start <= last:
                end = min(start + dt.timedelta(days=step - 1), last)
                self.apply(pending.where(day.between(F.lit(start), F.lit(end))), end, days.get(end))
                start = end + dt.timedelta(days=1)
        out = self.current()
        if out is None:
            return self.spark.createDataFrame([], readings.select(*CURRENT_COLUMNS).schema)
        return out


def feed_upsert_latest(spark: SparkSession, location: str, batch_days: int | None = None) -> DataFrame:
    """The current readings: every feed batch merged so later corrections win."""
    ctx = context(spark, location)
    merge = FeedMerge(spark, ctx.lasting_path("current_readings"), ctx.metrics())
    return merge.run(ctx.tables.feed_readings, batch_days)


FEED_UPSERT_LATEST_SQL = """
WITH r AS (
  SELECT asset_id, lower(trim(metric)) AS metric, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         loaded_at, feed_file
  FROM feed_readings WHERE lower(trim(metric)) IN (SELECT metric FROM metric_defs)
), k AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, metric, ts
                               ORDER BY loaded_at DESC, value DESC NULLS LAST, feed_file) AS rn FROM r)
SELECT asset_id, metric, ts, value, loaded_at, feed_file FROM k WHERE rn = 1
"""
