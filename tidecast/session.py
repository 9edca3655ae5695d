"""Session helpers.

Jobs never set cluster-wide options on a session they did not create; they
only read what the cluster provides (for example ``spark.checkpoint.dir``).
``build_session`` is for local runs and tests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidecast", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stage tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stage "
            "tables and streaming checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def store_root(spark: SparkSession, location: str) -> str:
    """Folder for the stage tables derived from the inputs at ``location``.

    Keyed by the input location so tables built from different inputs never
    mix.
    """
    key = hashlib.sha1(os.path.normpath(location).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tidecast-store/{key}"
