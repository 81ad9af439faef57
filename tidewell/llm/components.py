"""Connected components of an edge table, by repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.sinks.files import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); ``component`` is its smallest node.

    Each round gives a node the smallest label next to it and then that label's own
    label, so chains shorten by half.  Rounds are written to the shared folder, which
    cuts their lineage, and end when no label changes.
    """
    both = stage_table(edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct(), "edges")
    labels = stage_table(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("m"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("was"), F.least("component", "m").alias("c"))
        roots = labels.select(F.col("node").alias("c"), F.col("component").alias("root"))
        fresh = stage_table(lower.join(roots, "c").select("node", "was", F.least("c", "root").alias("component")), "labels")
        labels = fresh.select("node", "component")
        if fresh.where("component != was").isEmpty():
            return labels
