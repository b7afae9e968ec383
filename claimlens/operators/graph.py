"""Connected components of a claim graph with DataFrame joins.

Minimum-label propagation with pointer jumping: every node starts with the
smallest id among itself and its neighbours; each round a node takes the
smallest label offered across its edges, then the label of its label.  The
number of rounds grows with the logarithm of the component diameter, not
with the number of nodes.  Each round is a pair of joins and a grouped
minimum (partial aggregation), and the labels are checkpointed to the
session's checkpoint folder so the plan does not grow round after round.
Only a single count per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for an undirected graph; ``component`` is the smallest
    node id (in the ids' own ordering) of the node's component.

    ``edges`` has columns ``src`` and ``dst``; ``nodes`` (column ``node``) may add
    nodes without edges.  Self-loops are ignored.
    """
    from claimlens.session import checkpoint_root

    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint(eager=True)
    all_nodes = both.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = (all_nodes.distinct()
              .join(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m")),
                    "node", "left")
              .select("node", F.least(F.col("node"), F.coalesce("m", "node")).alias("label"))
              .checkpoint(eager=True))
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), "label"))
        lowest = (labels.unionByName(offered).groupBy("node")
                  .agg(F.min("label").alias("label")))
        parent = lowest.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (lowest.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("label", "before"), "node")
                   .where(F.col("label") != F.col("before")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")
