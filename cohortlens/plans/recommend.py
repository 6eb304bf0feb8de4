"""Creators that a brand may want to hire, from whom similar brands hired.

Two creators are similar when the same brands hired them (cosine over brands). Summing a candidate's
similarities to all creators that a brand hired comes to the same as walking from the brand over shared
creators to other brands, and on to theirs. So similarities of creators are never listed: a brand
with very many creators would make a pair of each two of them.

Scores of brands and candidates are far more than the rows they come from, and only a few of each brand
count. So brands and creators are dealt into blocks, and the task of two blocks sums the scores of one
brand at a time and passes on the best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stored

#: Rows of each side that a task gets, about.
BLOCK_ROWS = 500_000


def _best_of_blocks(k: int):
    """A function for two blocks: walks to other brands, and whom those hired."""
    import numpy as np
    import pyarrow as pa

    def best(walks: pa.Table, hires: pa.Table) -> pa.Table:
        column = lambda table, name: table[name].to_numpy()
        other, order = column(hires, "other_id"), np.argsort(column(hires, "other_id"), kind="stable")
        creators, creator = np.unique(column(hires, "creator_id")[order], return_inverse=True)
        weight, other = column(hires, "weight")[order], other[order]
        brand = column(walks, "brand_id")
        by_brand = np.argsort(brand, kind="stable")
        brand, shared = brand[by_brand], column(walks, "shared")[by_brand]
        to = column(walks, "other_id")[by_brand]
        first = np.searchsorted(other, to)
        length = np.searchsorted(other, to, "right") - first
        brands, starts = np.unique(brand, return_index=True)
        found = []
        for b, lo, hi in zip(brands, starts, [*starts[1:], len(brand)]):
            n = length[lo:hi]
            rows = np.arange(n.sum()) + np.repeat(first[lo:hi] - np.cumsum(n) + n, n)
            total = np.bincount(creator[rows], np.repeat(shared[lo:hi], n) * weight[rows], len(creators))
            # In millionths; sums that differ from a half by their rounding error alone are rounded up as well.
            some = np.flatnonzero(total > 0)
            score = np.floor(np.round(total[some] * 1e6, 5) + 0.5)
            some, score = some[score > 0], score[score > 0]
            if len(some) > k:
                least = np.partition(score, -k)[-k]
                above = np.flatnonzero(score > least)
                chosen = np.concatenate([above, np.flatnonzero(score == least)[:k - len(above)]])
                some, score = some[chosen], score[chosen]
            found.append((np.full(len(some), b), creators[some], score / 1e6))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("brand_id", "creator_id", "score"), columns)))

    return best


def creator_recommendations(hires: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best new creators of each brand: ``brand_id, rank, creator_id, score``.

    ``hires`` has ``brand_id, creator_id``. Scores are rounded to six places; equal ones are ranked by the
    smaller id. Brands without a candidate have no row.
    """
    hires = hires.select("brand_id", "creator_id").dropna().distinct()
    weights = hires.groupBy("creator_id").agg((1 / F.sqrt(F.count("*"))).alias("weight"))
    hires = stored(hires.join(weights, "creator_id"), "hires")
    others = hires.select(F.col("brand_id").alias("other_id"), "creator_id")
    # A brand's walk to itself marks its own creators: no sum makes up for it.
    walks = stored(hires.join(others, "creator_id").groupBy("brand_id", "other_id").agg(
        F.sum("weight").alias("shared")).withColumn("shared", F.when(
            F.col("brand_id") == F.col("other_id"), F.lit(float("-inf"))).otherwise(F.col("shared"))), "walks")
    # Creators whom only one brand hired all score the same with any other brand: the smallest ids are enough.
    alone = F.col("weight") == 1
    place = F.row_number().over(Window.partitionBy("brand_id", alone).orderBy("creator_id"))
    theirs = hires.withColumn("_place", place).where(~alone | (F.col("_place") <= k)).select(
        F.col("brand_id").alias("other_id"), "creator_id", "weight")
    brand_blocks, creator_blocks = (1 + df.count() // block_rows for df in (walks, hires))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = lambda key, blocks: F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    left = walks.select("*", block("brand_id", brand_blocks).alias("a"), every(creator_blocks).alias("b"))
    right = theirs.select("*", block("creator_id", creator_blocks).alias("b"), every(brand_blocks).alias("a"))
    best = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        _best_of_blocks(k), "brand_id long, creator_id long, score double")
    order = Window.partitionBy("brand_id").orderBy(F.desc("score"), "creator_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "brand_id", "rank", "creator_id", "score")
