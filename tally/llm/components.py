"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains need few rounds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.where("a != b").select("a", "b")
    edges = ends.union(ends.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        labels = labels.checkpoint()
        near = (edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        closer = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        root = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        after = closer.join(root, "label").select("node", "old", F.least("label", "root").alias("component")).checkpoint()
        labels = after.select("node", "component")
        if after.where("old != component").isEmpty():
            return labels
