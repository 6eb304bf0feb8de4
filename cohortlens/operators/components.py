"""Connected components of an undirected graph, safe for hubs and giant components.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) finish in O(log^2 n) rounds whatever the graph's
diameter, unlike min-label propagation, whose round count grows with the longest path.

The minimum of each neighbourhood is stored before it is joined back to the edges. A
join straight on the aggregate would reuse its partitioning, and adaptive execution
cannot split a skewed partition there; with both sides shuffled afresh it can, so
the edges of a hub are dealt to many tasks. Each round ends in a stored edge table,
which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import stored


def _stars_converged(edges: DataFrame) -> bool:
    """True when the edges form stars: no node is both a leaf and a centre, and no leaf
    hangs off two centres. Then each component is one centre with its leaves.

    One aggregate per node tells both: how many centres it has, and if it is one.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("hi").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")),
        F.struct(F.col("lo").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre")),
    )).alias("end")).select("end.*")
    roles = ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    return roles.where("leaf > 1 or (leaf = 1 and centre = 1)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")),
                      "large-star")
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = stored(edges.groupBy("hi").agg(F.min("lo").alias("m")), "small-star")
    neighbours = edges.join(smallest, "hi").where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return neighbours.unionByName(smallest.withColumnRenamed("m", "lo")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 1000) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of its component.

    ``edges`` holds one row per edge (repeats and both directions allowed,
    self-loops keep their node). Returns ``node, component`` for every node
    that has an edge.
    """
    pairs = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct(), "edges")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    current = (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    rounds = 0
    while not _stars_converged(current):
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        linked = stored(_large_star(current), "large-star-edges")
        current = stored(_small_star(linked), "star-edges")
    # Every edge now joins a leaf to its component's smallest node.
    root = current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return nodes.join(root, "node", "left").select(
        "node", F.coalesce("root", "node").alias("component"))
