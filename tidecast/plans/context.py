"""Shared job context: raw tables, the metric catalogue and the stage store."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import store_root
from tidecast.sources.store import refresh_or_load, stage
from tidecast.sources.tables import Tables

# The catalogue is a dimension of a few rows; refuse anything that would make
# collecting its names unsafe.
MAX_CATALOGUE_ROWS = 1000


# Raise this when a stored table's columns or meaning change: older tables are then built anew.
STORE_VERSION = 4


def inputs_fingerprint(spark: SparkSession, location: str) -> str:
    """A digest of the names, sizes and times of all files under ``location``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().toUri().getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


class Context:
    """Raw tables at ``location`` plus the stage store derived from them.

    Stage tables are kept per state of the input files, so no job reads a stage
    that was built before its inputs changed. ``lasting_path`` is for tables
    that are carried on from one delivery to the next, and for saved models.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.tables = Tables(spark, self.location)
        self.lasting = f"{store_root(spark, self.location)}/v{STORE_VERSION}"
        self.store = f"{self.lasting}/{inputs_fingerprint(spark, self.location)}"
        self._metrics: list[str] | None = None

    def metrics(self) -> list[str]:
        """Catalogue metric names in column order, the price last."""
        if self._metrics is None:
            rows = (self.tables.metric_defs.select("metric", "position")
                    .orderBy("position", "metric").limit(MAX_CATALOGUE_ROWS + 1).collect())
            if len(rows) > MAX_CATALOGUE_ROWS:
                raise ValueError("metric catalogue is larger than a dimension table should be")
            self._metrics = [r.metric for r in rows]
        return self._metrics

    def price_metric(self) -> str:
        rows = self.tables.metric_defs.where(F.col("is_price")).select("metric").limit(2).collect()
        if len(rows) != 1:
            raise ValueError("the metric catalogue must name exactly one price metric")
        return rows[0].metric

    def path(self, name: str) -> str:
        return f"{self.store}/{name}"

    def lasting_path(self, name: str) -> str:
        return f"{self.lasting}/{name}"

    def cached(self, name: str, build: Callable[[], DataFrame], refresh: bool = False,
               partition_by: list[str] | None = None) -> DataFrame:
        """The stage table ``name``, built and written when absent or on ``refresh``."""
        return refresh_or_load(self.spark, self.path(name), build, refresh, partition_by)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as stage table ``name`` and return the stored copy."""
        return stage(self.spark, self.path(name), df, partition_by)


def context(spark: SparkSession, location: str) -> Context:
    return Context(spark, location)
