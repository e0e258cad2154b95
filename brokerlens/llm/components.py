"""Connected components of a graph given by its edges, with Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges (a, b): the smallest node of its component.

    Each round gives a node the smallest label around it and then the label
    of that label, so long chains shrink quickly.  Rounds end when no label
    changes; each is cut off by a checkpoint.
    """
    both = edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select(
        "node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        around = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        new = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        ahead = new.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        new = new.join(ahead, F.col("label") == F.col("_n")).select(
            "node", "old", F.least("label", "_l").alias("label")).checkpoint()
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels
