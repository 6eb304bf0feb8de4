"""The last value known at a point in time, safe for keys with very long histories.

A join on "the newest row not later than this one" compares every row of a key with its whole
history. Here questions and history are put in one order instead, cut into slices by range
partitioning, and each question takes the last value before it. A question with none in its slice
takes the last one of the slices before, so a hot key is spread over as many tasks as it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stored


def with_last_known(questions: DataFrame, history: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add ``value``: that of the newest history row of the same ``key`` whose ``time`` isn't later.

    ``history`` has ``key, time, value``; rows without a value don't count, and among rows of one time the
    largest value does. Questions without a key or without such a row get null.
    """
    asked = questions.select(F.col(key).alias("key"), F.col(time).alias("time"), F.struct("*").alias("row"))
    known = history.where(F.col(value).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.col(value).alias("value"))
    rows = known.withColumn("asks", F.lit(0)).unionByName(
        asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    order = ["key", "time", "asks", "value"]
    rows = stored(rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "as-of-rows")
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("key", "slice").agg(
        F.max(F.when(F.col("asks") == 0, F.struct("time", "value")))["value"].alias("held"))
    carried = slices.select("key", "slice", F.last("held", ignorenulls=True).over(before).alias("carried")).where(
        "carried is not null")
    within = Window.partitionBy("key", "slice").orderBy("time", "asks", "value")
    found = rows.withColumn("last", F.last("value", ignorenulls=True).over(within)).where("asks = 1")
    return found.join(carried, ["key", "slice"], "left").select(
        "row.*", F.coalesce("last", "carried").alias(value))
