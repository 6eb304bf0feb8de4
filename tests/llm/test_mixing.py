"""Balanced rates against an independent solver, and whole copies near their targets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.mixing import _whole_copies, balanced_tilts


def _solve(sizes: np.ndarray, counts: np.ndarray, target: float) -> float:
    """The tilt at which documents give ``target`` words, by halving."""
    low, high = -50.0, 50.0
    for _ in range(300):
        tilt = (low + high) / 2
        words = (sizes * counts * np.exp(np.minimum(tilt * sizes, np.log(3)))).sum()
        low, high = (tilt, high) if words < target else (low, tilt)
    return low


@pytest.mark.parametrize("share", [0.02, 0.4, 1.0, 1.7, 2.9, 3.0])
def test_tilts_solve_the_dual(spark, share):
    pick = np.random.default_rng(6)
    rows, targets = [], {}
    for group, longest in enumerate([5, 300, 100_000]):
        sizes = np.unique(pick.integers(1, longest + 1, 200))
        counts = pick.integers(1, 50, len(sizes))
        rows += [(group, int(s), int(n)) for s, n in zip(sizes, counts)]
        targets[group] = float(share * (sizes * counts).sum()), sizes, counts
    sizes = spark.createDataFrame(rows, "group long, size long, n long")
    groups = sizes.groupBy("group").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                        F.min("size").alias("shortest"))
    groups = groups.withColumn("target", F.col("source_size") * share)
    found = {r.group: r.tilt for r in balanced_tilts(groups, sizes).collect()}
    for group, (target, own, counts) in targets.items():
        rate = lambda tilt: np.exp(np.minimum(tilt * own, np.log(3)))
        assert np.allclose(rate(found[group]), rate(_solve(own, counts, target)), atol=1e-4)


def test_many_sizes_are_rounded_near_the_target(spark):
    sizes = spark.range(100_000).select(F.lit(0).cast("long").alias("group"), (F.col("id") + 1).alias("size"),
                                        (F.col("id") % 3 + 1).alias("n"))
    total = sizes.agg(F.sum(F.col("size") * F.col("n"))).first()[0]
    for share in (0.3, 1.9):
        groups = spark.createDataFrame([(0, total, total * share, 1)],
                                       "group long, source_size long, target double, shortest long")
        given = _whole_copies(groups, sizes)
        words, rows, most = given.agg(F.sum(F.col("given") * F.col("size")), F.count("*"),
                                      F.max(F.col("given") / F.col("n"))).first()
        assert rows == 100_000 and most <= 3
        assert abs(words - total * share) <= total / 1000
