"""Exact position of rows within groups, safe for very large groups.

``row_number() OVER (PARTITION BY g ORDER BY …)`` sends each group to one task.
When one group holds a large share of all rows (for example events without a
deal id), that task does most of the work. ``position_in_group`` instead range
partitions on the group *and* the ordering columns, so a large group is cut
into many ordered slices processed in parallel. Each slice numbers its rows
locally; a small table of per-slice counts (one row per group and slice) gives
every slice its offset.

The range-partitioned, numbered rows are checkpointed to the session's
checkpoint folder before they are used twice. This pins the sampled range
boundaries and the local numbers, so the counts and the rows always agree, and
a lost executor cannot recompute a slice with different numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_dir


def position_in_group(df: DataFrame, group_col: str, order_cols: Sequence[str | Column],
                      name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, of type ``kind``.

    Ordering follows ``order_cols`` ascending; they must make the order total
    within a group (add a unique tie-break). NULL is a group of its own.
    """
    checkpoint_dir(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    numbered = (
        df.repartitionByRange(F.col(group_col), *order)
        .sortWithinPartitions(F.col(group_col), *order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.partitionBy(group_col).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = (
        numbered.groupBy("_slice", group_col)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select(F.col("_slice").alias("_s"), F.col(group_col).alias("_g"), "_first", "_before")
    )
    joined = numbered.join(
        slices,
        (F.col("_slice") == F.col("_s")) & F.col(group_col).eqNullSafe(F.col("_g")),
    )
    position = (F.col("_before") + (F.col("_seq") - F.col("_first")) + 1).cast(kind)
    return joined.withColumn(name, position).drop("_slice", "_seq", "_s", "_g", "_first",
                                                  "_before")
