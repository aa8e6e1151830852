"""Connected components of a bipartite graph, by label propagation.

Nodes are linked through shared link values (accounts through tax ids,
texts through hash buckets).  Every node starts with its own id as label;
each round, a link takes the smallest label of its nodes, each node the
smallest label of its links, and then the label of its label (pointer
jumping, so long chains settle in logarithmically many rounds).  Labels
only decrease and always name a node of the same component; the loop stops
when a round changes none, leaving every node labelled with the smallest
node id of its component.

A link shared by a huge number of nodes, or a giant component, puts many
rows on one join key.  Every such join reads two stored tables, so both of
its sides are shuffled for the join alone and adaptive execution splits the
large partition; aggregates combine map-side.  The stored tables also keep
the plan from growing with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import stored


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``node``,
    ``link``) and of ``nodes`` (column ``node``, for nodes without links).

    ``component`` is the smallest node id of the node's component.
    """
    edges = stored(edges.select("node", "link").distinct(), "component-edges")
    all_nodes = edges.select("node")
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = stored(all_nodes.distinct().withColumn("component", F.col("node")), "component-labels")

    while True:
        by_link = stored(edges.join(labels, "node").groupBy("link").agg(F.min("component").alias("_via")), "component-links")
        offered = stored(edges.join(by_link, "link").groupBy("node").agg(F.min("_via").alias("_offer")), "component-offers")
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least("component", F.coalesce("_offer", "component")).alias("_new"), F.col("component").alias("_before")
        )
        jumps = labels.select(F.col("node").alias("_via_node"), F.col("component").alias("_jump"))
        updated = stored(
            stepped.join(jumps, F.col("_new") == F.col("_via_node"), "left").select(
                "node", F.least("_new", F.coalesce("_jump", "_new")).alias("component"), "_before"
            ),
            "component-labels",
        )
        labels = updated.drop("_before")
        if updated.filter(F.col("component") != F.col("_before")).isEmpty():
            return labels
