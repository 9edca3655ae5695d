"""Connected components of a link table, by min-label spreading with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to by any path.

    ``links`` has two long columns. Every round each node takes the smallest
    label among its neighbours, then the label of that label, so a path of n
    links needs about log(n) rounds.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    edges = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")).checkpoint()
    while True:
        near = (edges.join(labels.select(F.col("node").alias("other"), "component"), "other")
                     .groupBy("node").agg(F.min("component").alias("near")))
        spread = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = spread.join(jump, "label").select("node", F.least("label", "next").alias("label"), "component").checkpoint()
        labels = moved.select("node", F.col("label").alias("component"))
        if moved.where(F.col("label") != F.col("component")).isEmpty():
            return labels
