"""Totals over every subtree of a large forest, by parallel tree contraction.

Walking up level by level takes as many rounds as the deepest path has nodes. Contraction
(Miller and Reif, "Parallel Tree Contraction and Its Application", FOCS 1985) needs a number
of rounds that grows with the logarithm of the number of nodes. Each round

* rakes: all leaves leave the tree, their totals are final and are added to their parents;
* compresses: on chains of nodes with one child each, nodes that are no neighbours are cut out,
  and the child below hangs from the parent above.

Once the tree is gone, the rounds are gone through backwards: a node that was cut out has the
total of its child plus what both held then.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import stored


def _turn(node: Column, depth: Column, turn: int) -> Column:
    """Order in which chain nodes are cut out: a node goes if it comes before both neighbours.

    Depths with the fewest factors of two go first, which halves a chain of consecutive
    depths in each round. Hashes decide between equal ones.
    """
    return F.struct(depth.bitwiseAND(-depth), F.xxhash64(node, F.lit(turn)))


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node, the node itself included.

    ``tree`` has one row per node: ``node``, ``parent`` (null at a root), ``depth`` (one more than
    the parent's) and the integer columns ``values``, none of them null. Parents must be
    nodes of the table. Returns ``node`` and ``values``; a table without rows gives none.
    """
    held = [F.col(v) for v in values]
    lifts = [f"lift_{v}" for v in values]  # held by nodes cut out between a node and its parent
    active = tree.select("node", "parent", "depth", (F.col("depth") - 1).alias("parent_depth"),
                         *held, *[F.lit(0).cast("long").alias(name) for name in lifts])
    finished, cut = [], []
    while True:
        turn = len(cut)
        children = active.where("parent is not null").groupBy(F.col("parent").alias("_of")).agg(
            F.count("*").alias("n_children"), F.min(F.struct("node", "depth", *lifts)).alias("child"))
        marked = stored(active.join(children, F.col("node") == F.col("_of"), "left").drop("_of"),
                        "tree-children")
        if marked.isEmpty():
            break
        leaves = marked.where("n_children is null")
        finished.append(leaves.select("node", *values))

        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("_of")).agg(
            *[F.sum(F.col(v) + F.col(name)).alias(f"raked_{v}") for v, name in zip(values, lifts)])
        inner = marked.where("n_children is not null").join(
            raked, F.col("node") == F.col("_of"), "left")
        own = _turn(F.col("node"), F.col("depth"), turn)
        is_cut = (
            F.col("parent").isNotNull() & (F.col("n_children") == 1) & F.col("_of").isNull()
            & (own < _turn(F.col("parent"), F.col("parent_depth"), turn))
            & (own < _turn(F.col("child.node"), F.col("child.depth"), turn)))
        inner = stored(inner.select(
            "node", "parent", "depth", "parent_depth", "child", *lifts, is_cut.alias("is_cut"),
            *[(F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values]),
            "tree-inner-nodes")

        gone = inner.where("is_cut")
        cut.append(gone.select("node", F.col("child.node").alias("child"), *[
            (F.col(v) + F.col(f"child.{name}")).alias(v) for v, name in zip(values, lifts)]))
        above = gone.select(
            F.col("child.node").alias("_child"), F.col("parent").alias("_parent"),
            F.col("parent_depth").alias("_depth"),
            *[(F.col(v) + F.col(name)).alias(f"_{name}") for v, name in zip(values, lifts)])
        active = inner.where("not is_cut").join(above, F.col("node") == F.col("_child"), "left").select(
            "node", F.coalesce("_parent", "parent").alias("parent"), "depth",
            F.coalesce("_depth", "parent_depth").alias("parent_depth"), *values,
            *[(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in lifts])

    totals: list[DataFrame] = []  # of all nodes that outlived the round looked at
    for leaves, gone in zip(reversed(finished), reversed(cut)):
        if totals:
            below = reduce(DataFrame.unionByName, totals).select(
                F.col("node").alias("_node"), *[F.col(v).alias(f"_{v}") for v in values])
            totals.append(stored(gone.join(below, F.col("child") == F.col("_node")).select(
                "node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]), "tree-cut-nodes"))
        totals.append(leaves)
    return reduce(DataFrame.unionByName, totals) if totals else tree.select("node", *values)
