"""App-event operators: exact-name filters, event dedupe and daily activity.

The export repeats about 1% of rows (same ``event_id``), and one account can
hold a large share of all events. Daily activity is therefore computed by
hash-partitioning the filtered events once on ``(user, date)``: copies of an
event share that key, so the dedupe and the per-day aggregate run in the same
stage without a second shuffle, and a heavy user is spread over its dates
instead of landing in one task. Everything after that works on user-days,
which are orders of magnitude fewer than events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import parsing as X


def filter_events(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose ``event_name`` is exactly one of ``names`` (case and spaces matter)."""
    return events.where(F.col("event_name").isin(*names))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies of an event are identical rows."""
    return events.dropDuplicates(["event_id"])


def log_start(events: DataFrame) -> Column:
    """The first UTC date of the event log, as a one-value subquery for use in filters."""
    return events.select(D.utc_date(F.min("created_at_timestamp"))).scalar()


def event_tasks(events: DataFrame) -> int:
    """Tasks to deal single events to: as many as shuffle partitions are configured, or more if those are few.

    Adaptive execution merges partitions by their size in compressed shuffle files. Events that are
    grouped by id take up tens of times as much memory, so the number is given, which stops merging.
    """
    configured = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, min(4 * configured, 200))


def dealt_by_user(members: DataFrame) -> DataFrame:
    """Rows with a ``user_id``, dealt to as many tasks as single events, for a join with user-days.

    The user-days follow into the same tasks. Otherwise adaptive execution would merge both sides of the
    join, and a task would sort more of them the longer the event log is.
    """
    return members.repartition(event_tasks(members), "user_id")


def activity_user_days(events: DataFrame, names: Sequence[str] = P.ACTIVITY_EVENTS,
                       session_event: str = P.SESSION_EVENT) -> DataFrame:
    """Per numeric user id and UTC date: activity events, sessions and session length.

    ``user_id`` text is read as a decimal number; text that is not a whole
    number belongs to nobody and is dropped before the shuffle. Output columns:
    ``user_id, activity_date, events, sessions, session_length, malformed``,
    where ``malformed`` counts session lengths that are not decimal text so a
    caller can fail the run for the users it keeps.
    """
    length = F.col("event_prop_session_length")
    rows = (
        filter_events(events, names)
        .select(
            "event_id",
            X.to_whole_id(F.col("user_id")).alias("user_id"),
            D.utc_date(F.col("created_at_timestamp")).alias("activity_date"),
            (F.col("event_name") == session_event).alias("is_session"),
            F.when(X.is_decimal_text(length), length.cast(X.DECIMAL)).alias("length"),
            (length.isNotNull() & ~X.is_decimal_text(length)).alias("is_malformed"),
        )
        .where(F.col("user_id").isNotNull())
        .repartition(event_tasks(events), "user_id", "activity_date")
        .dropDuplicates(["user_id", "activity_date", "event_id"])
    )
    return rows.groupBy("user_id", "activity_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_session").alias("sessions"),
        F.sum("length").alias("session_length"),
        F.count_if("is_malformed").alias("malformed"),
    )


def fail_on_malformed(activity: DataFrame) -> DataFrame:
    """Fail the query if a kept user-day has a malformed session length."""
    checked = F.when(
        F.col("malformed") > 0,
        F.raise_error(F.concat(F.lit("malformed session length for user "),
                               F.col("user_id").cast("string"), F.lit(" on "),
                               F.col("activity_date").cast("string"))).cast(X.DECIMAL),
    ).otherwise(F.col("session_length"))
    return activity.withColumn("session_length", checked).drop("malformed")


def population_activity(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Daily activity of the given members only, with the malformed-length check."""
    kept = activity.join(dealt_by_user(members.select("user_id")), "user_id", "left_semi")
    return fail_on_malformed(kept)


def activity_user_dates(events: DataFrame, names: Sequence[str] = P.ACTIVITY_EVENTS) -> DataFrame:
    """Distinct (user text, UTC date) pairs of activity events with a non-null user.

    Any non-null user text counts, anonymous device ids included, compared
    exactly. Copies of an event produce the same pair, so no event dedupe is
    needed here.
    """
    return (
        filter_events(events, names)
        .where(F.col("user_id").isNotNull())
        .select("user_id", D.utc_date(F.col("created_at_timestamp")).alias("activity_date"))
        .distinct()
    )
