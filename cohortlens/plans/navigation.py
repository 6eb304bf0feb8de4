"""How users move through the app: visits and the events that follow one another in them.

One account can hold a tenth of all events, so its events are cut into ordered slices by range
partitioning. Only the first event of a slice looks beyond it, at the last one of the slices before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators import activity as A
from cohortlens.session import stored


def with_previous_event(events: DataFrame) -> DataFrame:
    """Add ``previous``: time and name of the user's event before, null at their first one.

    ``events`` has ``user_id, event_id, created_at_timestamp, event_name``; ties in time are ordered by id.
    """
    order = ["created_at_timestamp", "event_id"]
    rows = stored(events.repartitionByRange("user_id", *order).withColumn("slice", F.spark_partition_id()),
                  "ordered-events")
    event = F.struct(F.col("created_at_timestamp").alias("at"), F.col("event_name").alias("name"))
    lasts = rows.groupBy("user_id", "slice").agg(F.max_by(event, F.struct(*order)).alias("last"))
    before = lasts.select("user_id", "slice", F.lag("last").over(
        Window.partitionBy("user_id").orderBy("slice")).alias("carried")).where("carried is not null")
    within = Window.partitionBy("user_id", "slice").orderBy(*order)
    return rows.withColumn("own", F.lag(event).over(within)).join(
        before, ["user_id", "slice"], "left").withColumn("previous", F.coalesce("own", "carried")).drop(
        "slice", "own", "carried")


def navigation_flow(app_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often one event follows another within a visit, and where visits start and end.

    A visit ends where the user's next event comes more than ``gap_minutes`` later. Null stands for the
    outside of a visit.
    """
    events = A.distinct_events(app_events.where(F.col("user_id").isNotNull()).select(
        "user_id", "event_id", "created_at_timestamp", "event_name"))
    steps = with_previous_event(events)
    gap = F.unix_micros("created_at_timestamp") - F.unix_micros(F.col("previous.at"))
    goes_on = F.coalesce(gap <= gap_minutes * 60_000_000, F.lit(False))
    step = lambda one, two: F.struct(one.alias("from_event"), two.alias("to_event"))
    nowhere, here = F.lit(None).cast("string"), F.col("event_name")
    came_from = F.col("previous.name")
    moves = steps.select("user_id", F.explode(
        F.when(goes_on, F.array(step(came_from, here)))
        .when(F.col("previous").isNull(), F.array(step(nowhere, here)))
        .otherwise(F.array(step(came_from, nowhere), step(nowhere, here)))).alias("move"))
    # A user's last event ends a visit too, though no later event shows it.
    ends = events.groupBy("user_id").agg(F.max_by(
        "event_name", F.struct("created_at_timestamp", "event_id")).alias("last")).select(
        "user_id", step(F.col("last"), nowhere).alias("move"))
    per_user = moves.unionByName(ends).groupBy("move", "user_id").agg(F.count("*").alias("n"))
    flow = per_user.groupBy("move").agg(F.sum("n").alias("transitions"), F.count("*").alias("users"))
    total = F.sum("transitions").over(Window.partitionBy("move.from_event"))
    return flow.select("move.from_event", "move.to_event", "transitions", "users",
                       (F.col("transitions") / total).alias("from_share"))
