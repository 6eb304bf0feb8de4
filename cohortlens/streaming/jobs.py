"""Structured Streaming jobs over the event and snapshot exports.

Each job reads its export folder as a file stream with the declared schema and applies every
micro-batch with ``foreachBatch`` to maintained tables (``TableStore``). The stream's checkpoint
records which files each batch held; a batch that is replayed after a restart finds its rows
in the tables and changes nothing. Late events update the rows of their own date or thread.

State that must grow without bound (every event id seen, every thread's events) is kept in these
tables rather than in streaming state, so it lives on shared storage, scales with the cluster
and survives executor loss. A batch reads only the dates or buckets that it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.operators import activity as A
from cohortlens.operators import ordering as O
from cohortlens.plans import incremental as INC
from cohortlens.plans import ingest as IN
from cohortlens.plans import responsiveness as RS
from cohortlens.session import stored, temporary_tables
from cohortlens.sources import store
from cohortlens.sources.store import Change, TableStore
from cohortlens.sources.tables import schema_of


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over an export folder (or one export file) with the declared schema.

    New files dropped into the folder are picked up by later micro-batches. A
    single file is streamed through its folder with a name filter.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not store.is_directory(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    ``handler(batch_df, batch_id)`` is called once per micro-batch; the
    checkpoint lets a later run resume after the last committed batch.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- typed event table --------------------------------------------------------------------------

TYPED_EVENT_SCHEMA = (
    "event_id BIGINT, user_id STRING, user_num DECIMAL(38,9), event_name STRING, "
    "created_at_timestamp TIMESTAMP, event_date DATE, event_prop_lwt_id STRING, lwt_num DECIMAL(38,9), "
    "event_prop_creator_id STRING, creator_num DECIMAL(38,9), session_seconds DECIMAL(38,9)")


def stream_app_events_to_table(spark: SparkSession, source: str, target: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Continuously load the event export into the typed event table and its quarantine."""
    stream = read_stream(spark, source, "app_events", max_files_per_trigger)
    run_until_caught_up(stream, lambda df, _id: IN.load_app_events(df, target), checkpoint)


def read_typed_events(spark: SparkSession, target: str) -> DataFrame:
    """The typed event table with its published column order."""
    return TableStore(spark, target).read("app_events", TYPED_EVENT_SCHEMA)


# --- daily active users -------------------------------------------------------------------------

def refresh_daily_active_users(batch: DataFrame, state: str) -> None:
    """Add a batch's activity events to the users of their dates."""
    rows = A.filter_events(batch, P.ACTIVITY_EVENTS).where(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", D.utc_date(F.col("created_at_timestamp")).alias("activity_date"),
        F.lit(1).cast("bigint").alias("events"))
    with temporary_tables():
        INC.add_user_days(TableStore(batch.sparkSession, state), rows, "active_events", "active_users",
                          INC.ACTIVE_USER_SCHEMA)


def stream_daily_active_users(spark: SparkSession, source: str, state: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Daily active users kept current from the event stream, late events included."""
    stream = read_stream(spark, source, "app_events", max_files_per_trigger)
    run_until_caught_up(stream, lambda df, _id: refresh_daily_active_users(df, state), checkpoint)


def read_daily_active_users(spark: SparkSession, state: str) -> DataFrame:
    """``activity_date, dau, events`` of every date with an active user."""
    users = TableStore(spark, state).read("active_users", INC.ACTIVE_USER_SCHEMA)
    return users.groupBy("activity_date").agg(
        F.count("*").alias("dau"), F.sum("events").alias("events"))


# --- per-user daily activity --------------------------------------------------------------------

def stream_user_daily_activity(spark: SparkSession, source: str, state: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Per-user daily activity maintained from the event stream."""
    stream = read_stream(spark, source, "app_events", max_files_per_trigger)
    run_until_caught_up(
        stream, lambda df, batch_id: INC.refresh_daily_activity(df, batch_id, state), checkpoint)


# --- latest post metrics ------------------------------------------------------------------------

def stream_post_latest_metrics(spark: SparkSession, source: str, state: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Latest metrics per post maintained from the snapshot stream."""
    stream = read_stream(spark, source, "post_snapshots", max_files_per_trigger)
    run_until_caught_up(stream, lambda df, _id: IN.upsert_post_latest(spark, state, df),
                        checkpoint)


# --- first responses ----------------------------------------------------------------------------

DEAL_EVENT_SCHEMA = (
    "event_id BIGINT, thread_key STRING, event_name STRING, role STRING, "
    "created_at_timestamp TIMESTAMP, creator_id DECIMAL(38,9), lwt_date TIMESTAMP")
RESPONSE_SCHEMA = (
    "lwt_date TIMESTAMP, event_prop_lwt_id STRING, creator_id DECIMAL(38,9), countries STRING, "
    "cities STRING, first_event STRING, first_event_role STRING, first_event_time TIMESTAMP, "
    "second_event STRING, second_event_role STRING, second_event_time TIMESTAMP, "
    "time_diff_seconds BIGINT, influencer_response_status STRING")


#: Parts that the tables of deal threads are cut into.
THREAD_BUCKETS = 32


def refresh_first_response(batch: DataFrame, users: DataFrame, deals: DataFrame,
                           user_locations: DataFrame, locations: DataFrame, state: str) -> None:
    """Add a batch's deal events and recompute the response rows of the threads they belong to.

    Only buckets with such threads are read and rewritten; their other threads are carried
    over. A late event can therefore change, add or remove its thread's row.
    """
    with temporary_tables():
        tables = TableStore(batch.sparkSession, state)
        slot = store.bucket("thread_key", THREAD_BUCKETS)
        events = stored(RS.deal_events(batch, users, deals), "batch-deal-events")
        fresh = stored(tables.new_rows("deal_events", events, ["event_id"], slot), "new-deal-events")
        touched = fresh.select(F.col("thread_key").alias("_touched")).distinct()
        buckets = store.slots_of(fresh, slot)
        history = tables.read("deal_events", DEAL_EVENT_SCHEMA, buckets).unionByName(
            fresh)
        affected = history.join(touched, F.col("thread_key").eqNullSafe(F.col("_touched")), "left_semi")
        numbered = O.position_in_group(affected, "thread_key", ["created_at_timestamp", "event_id"],
                                       name="event_order")
        renewed = RS.first_response(numbered, user_locations, locations)
        kept = tables.read("responses", RESPONSE_SCHEMA, buckets).join(
            touched, F.col("event_prop_lwt_id").eqNullSafe(F.col("_touched")), "left_anti")
        tables.commit(
            Change("deal_events", fresh, slot),
            Change("responses", kept.unionByName(renewed),
                   store.bucket("event_prop_lwt_id", THREAD_BUCKETS), replace=True, slots=buckets))


def stream_first_response(spark: SparkSession, source: str, users: DataFrame, deals: DataFrame,
                          user_locations: DataFrame, locations: DataFrame, state: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Deal-thread first responses maintained from the event stream."""
    stream = read_stream(spark, source, "app_events", max_files_per_trigger)
    run_until_caught_up(
        stream,
        lambda df, _id: refresh_first_response(df, users, deals, user_locations, locations,
                                               state),
        checkpoint)


def read_first_response(spark: SparkSession, state: str) -> DataFrame:
    """The response row of every deal thread that has one."""
    return TableStore(spark, state).read("responses", RESPONSE_SCHEMA)
