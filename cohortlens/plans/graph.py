"""Payment-graph reports: connected marketplace groups and where brand money flows.

Both reports are iterative Spark jobs over an edge table derived from the fee
ledger. Every round is a handful of joins and aggregates; its result is
checkpointed to the session's checkpoint folder, so lineage stays one round
long and a lost executor only recomputes the current round. The only values
that reach the driver are per-round scalars (a convergence test or a change
norm), never nodes or edges.

The influence score is weighted PageRank solved by power iteration, stopped by
the standard contraction bound: with damping ``a`` the distance to the fixed
point is at most ``a / (1 - a)`` times the last step's L1 change.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.components import connected_components
from cohortlens.session import checkpoint_dir, stored


def marketplace_components(ledger: DataFrame) -> DataFrame:
    """Connected groups of brands and creators linked by qualifying payments.

    Each fee entry links the payment's payer and payee. Output: ``user_id,
    component_id`` (smallest user id of the group) and ``component_size``.
    """
    labels = connected_components(ledger, "user_id", "counterparty_id")
    labels = stored(labels, "component-labels")
    # The sizes are stored so that the join shuffles both sides and a giant component,
    # the rule in a payment graph, can be split over tasks.
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")),
                   "component-sizes")
    return labels.join(sizes, "component").select(
        F.col("node").cast("bigint").alias("user_id"),
        F.col("component").cast("bigint").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )


def weighted_pagerank(edges: DataFrame, src: str = "src", dst: str = "dst",
                      weight: str = "weight", damping: float = 0.85,
                      tol: float = 1e-6) -> DataFrame:
    """Stationary scores (summing to 1) of a damped walk along weighted directed edges.

    A walker follows an out-edge with probability proportional to its weight
    (repeated edges add up), and teleports uniformly with probability
    ``1 - damping``, or always from a node without out-edges. Iteration stops
    once every score is within ``tol`` relative of the fixed point, at the latest after
    the number of steps that bring it there from any start. Returns ``node, score``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    summed = (
        edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.sum(F.col(weight).cast("double")).alias("w"))
    )
    out_weight = summed.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        summed.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint(eager=True)
    )
    nodes = (
        summed.select(F.col("src").alias("node"))
        .unionByName(summed.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
              "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    teleport = (1.0 - damping) / n
    # Stop when damping / (1 - damping) * step <= tol * smallest possible score.
    step_bound = tol * teleport * (1.0 - damping) / damping
    scores = nodes.select("node", "has_out", F.lit(1.0 / n).alias("score"))
    dangling = float(nodes.where(~F.col("has_out")).count()) / n
    # All scores together are off by at most 2 * damping ** steps.
    steps = math.ceil(math.log(tol * teleport / 2) / math.log(damping))
    for _ in range(steps):
        inflow = (
            scores.join(links, F.col("node") == F.col("src"))
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        # Each node's new score sits beside its old one, so the step needs no second join.
        new = (
            scores.join(inflow, F.col("node") == F.col("dst"), "left")
            .select(
                "node", "has_out",
                (F.lit(teleport) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                                      + F.lit(dangling / n))).alias("score"),
                F.col("score").alias("_old"),
            )
            .checkpoint(eager=True)
        )
        stats = new.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))).alias("step"),
            F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling"),
        ).first()
        scores = new.drop("_old")
        dangling = float(stats["dangling"] or 0.0)
        if stats["step"] <= step_bound:
            break
    return scores.select("node", "score")


def creator_influence_rank(ledger: DataFrame, damping: float = 0.85) -> DataFrame:
    """Rank users by where brand fee money flows.

    Brand entries of the fee ledger give directed edges from the paying brand
    to the paid user, weighted by total fee revenue. Output: ``user_id, score``
    (scores sum to 1).
    """
    brand = ledger.where(F.col("role_type") == "brand").select(
        F.col("user_id").alias("src"), F.col("counterparty_id").alias("dst"),
        F.col("revenue").alias("weight"))
    return weighted_pagerank(brand, damping=damping).select(
        F.col("node").cast("bigint").alias("user_id"), F.col("score").cast("double"))
