"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b: 64-bit ids): node and component, the smallest id reachable.

    Every node takes the smallest label among its neighbours, then the label of its label,
    until nothing changes; the second step halves the depth of long chains. Each pass is
    staged on shared storage. A node with very many neighbours is a skewed join key whose
    partitions Spark splits, and the minima are combined before they are shuffled. An empty
    graph gives no rows; loops (a = b) give a component of their own.
    """
    both = staged(
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "near").distinct(),
        "graph-edges",
    )
    labels = staged(both.groupBy("node").agg(F.least("node", F.min("near")).alias("label")), "graph-labels")
    while True:
        offered = (
            both.join(labels.toDF("near", "offer"), "near").groupBy("node").agg(F.min("offer").alias("offer"))
        )
        lowered = staged(
            labels.join(offered, "node").select("node", F.least("label", "offer").alias("label"), F.col("label").alias("was")),
            "graph-lowered",
        )
        jumps = lowered.select(F.col("node").alias("label"), F.col("label").alias("up"))
        following = staged(lowered.join(jumps, "label").select("node", F.col("up").alias("label"), "was"), "graph-labels")
        labels = following.select("node", "label")
        if following.filter("label <> was").isEmpty():
            return labels.withColumnRenamed("label", "component")
