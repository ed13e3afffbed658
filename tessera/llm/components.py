"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); a component is named by its smallest node.

    Each round hands the smallest label to all neighbours and then follows the
    label's own label, so chains shrink by more than half a round.  Labels
    stay in tables; only whether one changed reaches the driver.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    loops = edges.select(F.col("a").alias("node"))
    both = cut_lineage(both)
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("was"))
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("up"))
        following = cut_lineage(lower.join(up, "component").select("node", F.least("component", "up").alias("component"), "was"))
        labels = following.select("node", "component")
        if following.where("component <> was").isEmpty():
            alone = loops.distinct().join(labels, "node", "left_anti").select("node", F.col("node").alias("component"))
            return labels.union(alone)
