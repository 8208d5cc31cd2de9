"""Connected components of a graph held as an edge DataFrame.

Min-label propagation with pointer jumping: each round every node takes
the least label among itself and its neighbours, then jumps to its
label's label.  Rounds are equi-joins and grouped minimums, and lineage is
cut every round with a reliable checkpoint in the cluster's checkpoint
folder, so a lost executor recomputes at most one round.  Joins are merge
joins: a side small enough to be broadcast would pass through the driver anew
in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` where ``component`` is the least node id of the
    component.  ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst``."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    # Only linked nodes take part; each starts from its least neighbour.
    labels = (both.groupBy(F.col("src").alias("node"))
              .agg(F.least(F.col("node"), F.min("dst")).alias("label")).checkpoint())
    for _ in range(max_rounds):
        offers = (both.join(labels.withColumnRenamed("node", "src").hint("merge"), "src")
                  .select(F.col("dst").alias("node"), "label", F.lit(None).cast("long").alias("old")))
        best = (labels.select("node", "label", F.col("label").alias("old")).unionByName(offers)
                .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        parents = best.select(F.col("node").alias("label"), F.col("label").alias("ll"))
        jumped = best.join(parents.hint("merge"), "label", "left").select(
            "node", F.least("label", F.coalesce("ll", "label")).alias("label"), "old")
        # The old label rides along, so convergence is a scan of the checkpoint.
        flagged = jumped.select("node", "label", (F.col("label") != F.col("old")).alias("changed")).checkpoint()
        labels = flagged.select("node", "label")
        if flagged.where(F.col("changed")).isEmpty():
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    linked = labels.select("node", F.col("label").alias("component"))
    return (nodes.select("node").distinct().join(linked.hint("merge"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
