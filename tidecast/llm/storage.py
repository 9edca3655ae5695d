"""Shared tables that cut the lineage between the steps of one operator.

Written Parquet lies in the folder named by ``spark.checkpoint.dir``, which
every executor sees, so a lost executor costs only the step that is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidecast.session import checkpoint_root


def shared_folder(spark, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidecast-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, level: int = 3) -> DataFrame:
    """Write ``df`` once to the shared folder, packed with zstd at ``level``, and return the written table."""
    path = shared_folder(df.sparkSession, name)
    df.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": level}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
