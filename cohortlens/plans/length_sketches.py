"""Quantiles of session lengths over any range of dates, from one small sketch per date.

Exact quantiles of a month need all its sessions again each day. A KLL sketch keeps a bounded sample of
a date's lengths, and sketches of several dates merge into one with the same relative rank error,
so months, quarters or rolling windows cost one row per date. New and late sessions are merged into
the sketch of their own date; sessions that were counted before are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import parsing as X
from cohortlens.operators import activity as A
from cohortlens.session import stored, temporary_tables
from cohortlens.sources.store import Change, TableStore, slots_of

SKETCHES = "session_date DATE, sessions BIGINT, lengths BINARY"
#: Items that a sketch keeps on its top level; ranks err by less than 1 % of all values.
SKETCH_SIZE = 400


def add_sessions(app_events: DataFrame, state: str) -> None:
    """Merge the concluded sessions of a batch of events into the sketches of their dates."""
    date = F.col("session_date")
    rows = A.filter_events(app_events, (P.SESSION_EVENT,)).where(
        F.col("event_prop_session_length").isNotNull()).select(
        "event_id", D.utc_date(F.col("created_at_timestamp")).alias("session_date"),
        X.strict_decimal(F.col("event_prop_session_length"), "session length").cast("double").alias("length"))
    with temporary_tables():
        tables = TableStore(app_events.sparkSession, state)
        fresh = stored(tables.new_rows("counted_sessions", stored(rows, "sessions"), ["event_id"], date), "new-sessions")
        added = fresh.groupBy("session_date").agg(
            F.count("*").alias("sessions"), F.kll_sketch_agg_double("length", SKETCH_SIZE).alias("lengths"))
        held = tables.read("length_sketches", SKETCHES, slots_of(fresh, date))
        merged = held.unionByName(added).groupBy("session_date").agg(
            F.sum("sessions").alias("sessions"), F.kll_merge_agg_double("lengths", SKETCH_SIZE).alias("lengths"))
        tables.commit(Change("counted_sessions", fresh.select("event_id", "session_date"), date),
                      Change("length_sketches", merged, date, replace=True))


def monthly_session_lengths(spark: SparkSession, state: str) -> DataFrame:
    """Per month the number of sessions and estimated quartiles and 90th percentile of their length."""
    months = TableStore(spark, state).read("length_sketches", SKETCHES).groupBy(
        D.month_start(F.col("session_date")).alias("month")).agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_double("lengths", SKETCH_SIZE).alias("lengths"))
    shares = {"p25_seconds": 0.25, "p50_seconds": 0.5, "p75_seconds": 0.75, "p90_seconds": 0.9}
    return months.select("month", "sessions", *[
        F.kll_sketch_get_quantile_double("lengths", F.lit(share)).alias(name) for name, share in shares.items()])
