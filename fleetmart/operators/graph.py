"""Connected components of a large undirected graph, as DataFrame jobs.

The algorithm alternates the "large-star" and "small-star" operations of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
until the edge set stops changing; it needs O(log n) rounds whatever the
graph's diameter. Each operation is a grouped minimum and a join, so a node
with a huge neighbourhood is handled by partial aggregation and adaptive skew
joins rather than by gathering its neighbours in one place. The edge set is
checkpointed to the session's checkpoint directory every round, which keeps
the plan short and lets a lost executor recompute only the last round.

Node identifiers may be of any type with an order; a component is labelled by its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.session import shared_dir


def _neighbours(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's closed neighbourhood."""
    n = _neighbours(edges)
    smallest = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (n.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller-or-equal neighbours to the smallest of them."""
    n = _neighbours(edges).where(F.col("v") <= F.col("u"))
    smallest = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    spokes = n.join(smallest, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    hubs = smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(hubs).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns src, dst) with the smallest node of its component.

    Returns (node, component). Self-edges may be used to add isolated nodes.
    """
    shared_dir(edges.sparkSession)
    edges = (edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
             .distinct().checkpoint())
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    current = edges.where(F.col("src") != F.col("dst"))
    size = current.count()
    while size:
        after = _small_star(_large_star(current)).checkpoint()
        # Both edge sets are distinct, so they are equal when they have the same size and nothing is new.
        before, size = size, after.count()
        same = size == before and after.exceptAll(current).isEmpty()
        current = after
        if same:
            break
    # At the fixed point every edge joins a node to its component's smallest node.
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    return (nodes.join(labels, nodes["node"] == labels["src"], "left")
            .select("node", F.coalesce(F.least("component", "node"), F.col("node")).alias("component")))
