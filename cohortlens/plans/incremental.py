"""Keeping per-user daily activity current as new export batches arrive.

A ``TableStore`` holds two kinds of tables, both by date: the ids of the events that were
counted, and the counts per user and day. A batch reads only the dates that it has events of,
leaves out events that were counted before, adds the rest to the counts and commits both
tables together. A late event so updates the row of its own date, a repeated event or a
batch that is delivered again changes nothing, and a stopped run can start over.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import parsing as X
from cohortlens.operators import activity as A
from cohortlens.session import checkpoint_dir, stored, temporary_tables
from cohortlens.sources.store import Change, TableStore, slots_of

USER_DAY_SCHEMA = (
    "user_id BIGINT, activity_date DATE, events BIGINT, sessions BIGINT, "
    "session_length DECIMAL(38,9), malformed BIGINT")
ACTIVE_USER_SCHEMA = "user_id STRING, activity_date DATE, events BIGINT"


def add_user_days(tables: TableStore, events: DataFrame, counted: str, days: str, schema: str,
                  **marks: object) -> None:
    """Add events to the table ``days`` of sums per ``user_id`` and ``activity_date``.

    ``events`` has an ``event_id`` beside the columns of ``schema``, whose other columns are summed. The
    table ``counted`` remembers the event ids.
    """
    date = F.col("activity_date")
    fresh = stored(tables.new_rows(counted, stored(events, "batch-events"), ["event_id"], date), "new-events")
    held = tables.read(days, schema, slots_of(fresh, date))
    rows = held.unionByName(fresh.select(*held.columns))
    sums = rows.groupBy("user_id", "activity_date").agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in held.schema[2:]])
    tables.commit(Change(counted, fresh.select("event_id", "activity_date"), date),
                  Change(days, sums, date, replace=True), **marks)


def _activity_rows(batch: DataFrame) -> DataFrame:
    length = F.col("event_prop_session_length")
    one_if = lambda condition: condition.cast("bigint")
    return (
        A.filter_events(batch, P.ACTIVITY_EVENTS)
        .select(
            "event_id",
            X.to_whole_id(F.col("user_id")).cast("bigint").alias("user_id"),
            D.utc_date(F.col("created_at_timestamp")).alias("activity_date"),
            F.lit(1).cast("bigint").alias("events"),
            one_if(F.col("event_name") == P.SESSION_EVENT).alias("sessions"),
            F.when(X.is_decimal_text(length), length.cast(X.DECIMAL)).alias("session_length"),
            one_if(length.isNotNull() & ~X.is_decimal_text(length)).alias("malformed"),
        )
        .where(F.col("user_id").isNotNull())
    )


def refresh_daily_activity(batch: DataFrame, batch_id: int, state: str) -> bool:
    """Merge one export batch into the daily activity state; False if it was merged before.

    Batches are numbered upwards; one with the number of the last merged batch or a smaller one is
    passed over.
    """
    with temporary_tables():
        tables = TableStore(batch.sparkSession, state)
        if batch_id <= int(tables.marks.get("last_batch", -1)):
            return False
        add_user_days(tables, _activity_rows(batch), "counted_events", "user_days", USER_DAY_SCHEMA,
                      last_batch=batch_id)
    return True


def read_daily_activity(users: DataFrame, state: str) -> DataFrame:
    """The maintained daily activity of live creators, as the user table knows them now."""
    members = users.where(
        F.col("role_id").isin(*P.CREATOR_ROLES) & F.col("deleted_at").isNull()
        & ~F.coalesce(F.col("is_test"), F.lit(False))).select(F.col("id").alias("user_id"))
    days = TableStore(users.sparkSession, state).read("user_days", USER_DAY_SCHEMA)
    return A.population_activity(days, members).select(
        "user_id", "activity_date", "events", "sessions", "session_length")


def new_state_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for one maintained table."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
