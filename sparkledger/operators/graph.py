"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: each node labelled with the smallest node id
    reachable from it (code-point order of the ids).

    Minimum-label propagation with pointer jumping: every round each node takes
    the smallest label among itself and its neighbours, then the label of its
    label.  Each round is one join and one grouped ``min``; the labels are
    checkpointed so lineage stays short, and the loop stops only when no label
    changes.
    """
    und = (edges.select("src", "dst")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = und.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.col("src")).alias("component")).checkpoint()
    while True:
        spread = und.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("component").alias("next"))
        best = (spread.groupBy("node").agg(F.min("next").alias("next")).join(labels, "node")
                .select("node", "component", F.least("next", "component").alias("next")))
        up = labels.select(F.col("node").alias("next"), F.col("component").alias("_up"))
        step = best.join(up, "next").select("node", "component", F.least("next", "_up").alias("next")).checkpoint()
        labels = step.select("node", F.col("next").alias("component"))
        if step.where(F.col("component") != F.col("next")).isEmpty():
            return labels
