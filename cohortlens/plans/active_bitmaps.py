"""Exact active users over any window, kept current without reading the event history again.

Each user gets the next free number when first seen. A date's active users are then bitmaps over
these numbers, 4 KB for 32,768 users, and the users of a month are the OR of its dates' bitmaps. Adding
a user to a date twice changes nothing, so repeated and late events need no care, and
a new date costs its own events plus the small bitmaps of the dates before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import dates as D
from cohortlens.operators import activity as A
from cohortlens.operators.ordering import position_in_group
from cohortlens.session import stored, temporary_tables
from cohortlens.sources.store import Change, TableStore, bucket, slots_of

NUMBERS = "user_id STRING, number BIGINT"
BITMAPS = "activity_date DATE, block BIGINT, users BINARY"
#: Parts that the table of user numbers is cut into.
USER_BUCKETS = 32


def add_active_users(events: DataFrame, state: str) -> None:
    """Add the users of a batch of activity events to the bitmaps of their dates."""
    with temporary_tables():
        tables = TableStore(events.sparkSession, state)
        days = stored(A.activity_user_dates(events), "active-days")
        slot, date = bucket("user_id", USER_BUCKETS), F.col("activity_date")
        known = tables.read("user_numbers", NUMBERS, slots_of(days, slot))
        new = days.select("user_id").distinct().join(known, "user_id", "left_anti")
        taken = int(tables.marks.get("numbered_users", 0))
        new = stored(position_in_group(new.withColumn("all", F.lit(0)), "all", ["user_id"]).select(
            "user_id", (F.col("position") + F.lit(taken).cast("bigint")).alias("number")), "new-users")
        bits = days.join(known.unionByName(new), "user_id").groupBy(
            date, F.bitmap_bucket_number("number").alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))
        merged = tables.read("active_bitmaps", BITMAPS, slots_of(days, date)).unionByName(bits).groupBy(
            date, "block").agg(F.bitmap_or_agg("users").alias("users"))
        tables.commit(Change("user_numbers", new, slot), Change("active_bitmaps", merged, date, replace=True),
                      numbered_users=taken + new.count())


def rolling_active_users(spark: SparkSession, state: str, as_of, days: int = 30, since=None) -> DataFrame:
    """Per date the active users and the distinct ones of the trailing ``days`` days, both exact.

    Dates run from the first active one, or from ``since``, through ``as_of``; only bitmaps of these and the
    ``days - 1`` dates before are read.
    """
    as_of, tables = D.as_date(as_of), TableStore(spark, state)
    dates = [dt.date.fromisoformat(s) for s in tables.slots("active_bitmaps")]
    first = D.as_date(since) if since else min(dates, default=as_of + dt.timedelta(days=1))
    start = first - dt.timedelta(days=days - 1)
    bitmaps = tables.read("active_bitmaps", BITMAPS, [str(d) for d in dates if start <= d <= as_of])
    reached = bitmaps.select("block", "users", F.col("activity_date").alias("own"), F.explode(F.sequence(
        F.greatest("activity_date", F.lit(first)),
        F.least(F.date_add("activity_date", days - 1), F.lit(as_of)))).alias("activity_date"))
    counts = reached.groupBy("activity_date", "block").agg(
        F.bitmap_count(F.bitmap_or_agg("users")).alias("mau"),
        F.sum(F.when(F.col("own") == F.col("activity_date"), F.bitmap_count("users")).otherwise(0)).alias("dau"))
    found = counts.groupBy("activity_date").agg(F.sum("dau").alias("dau"), F.sum("mau").alias("mau"))
    n_dates = max((as_of - first).days + 1, 0)
    spine = spark.range(n_dates).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("activity_date"))
    return spine.join(found, "activity_date", "left").select(
        "activity_date", F.coalesce("dau", F.lit(0)).alias("dau"), F.coalesce("mau", F.lit(0)).alias("mau"))
