"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating *large-star* / *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds.  Each round is two aggregations and joins over the edge list;
the edge list is checkpointed between rounds to the session's checkpoint folder
so the lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbourhood member."""
    d = _both_ways(edges)
    m = d.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (d.join(m, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).where(F.col("b") < F.col("a"))
    m = d.groupBy("a").agg(F.min("b").alias("m"))
    linked = d.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (linked.unionByName(m.select("a", F.col("m").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and hash sum of an edge list; equal for equal lists."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``edges(a, b)``; ``component`` is its smallest node.

    Node ids may be any orderable type.  Self-loops are allowed.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node")))
    current = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    current = current.checkpoint()
    before, after = None, _fingerprint(current)
    while after != before:
        current = _small_star(_large_star(current)).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        before, after = after, _fingerprint(current)
    # converged: every component is a star around its smallest node
    centre = current.groupBy("b").agg(F.min("a").alias("component")).select(
        F.col("b").alias("node"), "component")
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("component"))
    labelled = centre.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
    return (nodes.distinct().join(labelled, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
