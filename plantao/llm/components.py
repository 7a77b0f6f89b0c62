"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns node, component.

    ``links`` holds undirected links a, b.  Each round takes the smallest
    label among a node's neighbours and then the label of that label, so a
    chain of n nodes needs about log2(n) rounds; rounds go on until nothing
    changes.  Labels are checkpointed after each round.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("_near")))
        moved = labels.join(near, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("_jump"))
        moved = moved.join(jump, "component", "left").select(
            "node", "_old", F.least("component", F.coalesce("_jump", "component")).alias("component")).checkpoint()
        labels = moved.drop("_old")
        if moved.filter("component <> _old").isEmpty():
            return labels
