"""Positions within groups, batch merges and streams equal their one-shot results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.operators.ordering import position_in_group
from cohortlens.plans import incremental as INC
from cohortlens.plans import ingest as IN
from cohortlens.sources.tables import read_table
from cohortlens.streaming import jobs as ST

from conftest import assert_same_rows, spark_rows


def test_position_in_group_handles_one_huge_group(spark):
    # one group holds most rows, NULL is its own group, ties are broken by id
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).when(F.col("id") % 10 == 8, F.lit(None))
        .otherwise((F.col("id") % 37).cast("string")).alias("g"),
        (F.col("id") % 97).alias("t"), F.col("id"))
    got = position_in_group(df.repartition(13), "g", ["t", "id"], name="pos")
    expected = df.withColumn("pos", F.row_number().over(
        Window.partitionBy("g").orderBy("t", "id")))
    assert_same_rows(spark_rows(got.select("g", "t", "id", "pos")),
                     spark_rows(expected.select("g", "t", "id", "pos")))


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="cohortlens-test-")


def test_post_latest_merge_is_order_free_and_replay_safe(spark, small_dir, scratch):
    snaps = read_table(spark, small_dir, "post_snapshots")
    one_shot = spark_rows(IN.post_latest_metrics(snaps))
    tagged = snaps.withColumn("b", F.pmod(F.xxhash64("media_id", "created_at"), F.lit(3)))
    state = os.path.join(scratch, "posts")
    for b in (2, 0, 1, 0):  # out of order, with batch 0 replayed
        IN.upsert_post_latest(spark, state, tagged.where(F.col("b") == b).drop("b"))
    assert_same_rows(spark_rows(IN.read_post_latest(spark, state)), one_shot)


def test_account_latest_merge_equals_one_shot(spark, small_dir, scratch):
    snaps = read_table(spark, small_dir, "account_snapshots")
    tagged = snaps.withColumn("b", F.pmod(F.xxhash64("id", "created_at"), F.lit(2)))
    state = os.path.join(scratch, "accounts")
    for b in (1, 0, 1):
        IN.upsert_account_latest(spark, state, tagged.where(F.col("b") == b).drop("b"))
    assert_same_rows(spark_rows(IN.read_account_latest(spark, state)),
                     spark_rows(IN.account_latest(snaps)))


def test_refresh_daily_activity_equals_batch_report(spark, small_dir, scratch):
    events = read_table(spark, small_dir, "app_events")
    tagged = IN.arrival_batches(events, 3).checkpoint()
    state = os.path.join(scratch, "activity")
    for b in (0, 1, 1, 2):  # batch 1 delivered twice: the second is already committed
        INC.refresh_daily_activity(tagged.where(F.col("batch") == b).drop("batch"), b, state)
    assert_same_rows(spark_rows(INC.read_daily_activity(read_table(spark, small_dir, "users"), state)),
                     spark_rows(jobs.user_daily_activity(spark, small_dir)))


def _split_export(spark, small_dir, scratch, name, parts):
    """Write a table as several files so a stream sees several micro-batches."""
    folder = os.path.join(scratch, f"{name}-export")
    read_table(spark, small_dir, name).repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


def test_streams_equal_batch_reports(spark, small_dir, scratch):
    source = _split_export(spark, small_dir, scratch, "app_events", 3)
    users = read_table(spark, small_dir, "users")
    state = os.path.join(scratch, "stream-activity")
    ST.stream_user_daily_activity(spark, source, state, state + "-ckpt", max_files_per_trigger=1)
    assert_same_rows(spark_rows(INC.read_daily_activity(users, state)),
                     spark_rows(jobs.user_daily_activity(spark, small_dir)))

    dau_state = os.path.join(scratch, "stream-dau")
    ST.stream_daily_active_users(spark, source, dau_state, dau_state + "-ckpt",
                                 max_files_per_trigger=1)
    exact = {r.activity_date: r.dau for r in jobs.rolling_active_users(
        spark, small_dir).collect() if r.dau > 0}
    streamed = {r.activity_date: r.dau for r in ST.read_daily_active_users(spark, dau_state)
                .where("activity_date <= '2024-06-30'").collect()}
    assert streamed == exact

    typed = os.path.join(scratch, "stream-typed")
    ST.stream_app_events_to_table(spark, source, typed, typed + "-ckpt", max_files_per_trigger=1)
    assert_same_rows(spark_rows(ST.read_typed_events(spark, typed)),
                     spark_rows(jobs.ingest_app_events(spark, small_dir)))


def test_stream_first_response_equals_batch(spark, small_dir, scratch):
    folder = os.path.join(scratch, "fr-export")
    read_table(spark, small_dir, "app_events").repartition(2).write.mode("overwrite").parquet(folder)
    t = {n: read_table(spark, small_dir, n) for n in ("users", "deals", "user_locations",
                                                     "locations")}
    state = os.path.join(scratch, "stream-fr")
    ST.stream_first_response(spark, folder, t["users"], t["deals"], t["user_locations"],
                             t["locations"], state, state + "-ckpt", max_files_per_trigger=1)
    assert_same_rows(spark_rows(ST.read_first_response(spark, state)),
                     spark_rows(jobs.first_response(spark, small_dir)))
