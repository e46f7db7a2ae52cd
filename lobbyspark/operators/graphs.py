"""Connected components of an edge list, as iterated DataFrame joins.

Each round every node takes the smallest label among itself and its
neighbours (hook), then the label of its label (shortcut, pointer jumping),
so labels travel many hops per round and rounds grow with the log of the
diameter rather than the diameter.  Each round's labels are checkpointed to
the shared checkpoint folder, which cuts the lineage and lets a lost
executor recompute one round, not all of them.  The driver only reads one
number per round: whether any label changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark.session import checkpoint_dir, stage


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Component label of every node: the smallest node id in its component.

    ``edges`` has columns ``src`` and ``dst``; ``nodes`` (column ``node``)
    adds nodes without edges.  Returns ``node``, ``component``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stage(both)
    all_nodes = both.select(F.col("a").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = all_nodes.distinct().select("node", F.col("node").alias("label"))
    labels = stage(labels)

    while True:
        # Hook: smallest label among the node and its neighbours.
        nbr = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b").groupBy(
            "a").agg(F.min("nl").alias("m"))
        hooked = labels.join(nbr, labels["node"] == nbr["a"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label"),
            F.col("label").alias("old"))
        # Shortcut: adopt the label of the node's label.
        parent = hooked.select(F.col("node").alias("p"), F.col("label").alias("pl"))
        jumped = hooked.join(parent, hooked["label"] == parent["p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label"),
            "old")
        jumped = stage(jumped)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count() > 0
        labels = jumped.select("node", "label")
        if not changed:
            break
    return labels.select("node", F.col("label").alias("component"))
