"""Versions of a saved model: each lies in a folder of its own, and a log says which one is in use.

A version is published after all of its files are written, so readers never see
half a model, and a stopped run leaves the earlier version in use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidecast.sources.store import read_stored


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make the model in ``<root>/<version>`` the one in use."""
    row = [(version, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, "version string, saved_at timestamp").write.mode("append").parquet(f"{root}/_published")


def published(spark: SparkSession, root: str) -> str | None:
    """Folder of the model in use, or None."""
    log = read_stored(spark, f"{root}/_published")
    return None if log is None else f"{root}/{log.agg(F.max(F.struct('saved_at', 'version')).alias('v')).first().v.version}"
