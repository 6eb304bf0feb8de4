"""Maintained tables: stops between any two steps, late rows, repeated deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans import incremental as INC
from cohortlens.plans import ingest as IN
from cohortlens.sources import store
from cohortlens.sources.store import Change, StagedStore, TableStore
from cohortlens.sources.tables import read_table
from cohortlens.streaming import jobs as ST

from builders import event, money, table, ts, user
from conftest import assert_same_rows, spark_rows

ROWS = "id long, day string, n long"


class Stopped(Exception):
    pass


@pytest.fixture
def stop_after(monkeypatch):
    """Let a run fail right after its n-th write, be it data or a commit."""
    left = [0]

    def counted(step):
        def call(*args):
            done = step(*args)
            left[0] -= 1
            if left[0] == 0:
                raise Stopped
            return done
        return call

    monkeypatch.setattr(TableStore, "_write", counted(TableStore._write))
    monkeypatch.setattr(TableStore, "_log", counted(TableStore._log))
    return lambda n: left.__setitem__(0, n)


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), ROWS)


def test_slots_are_added_to_replaced_and_emptied(spark, tmp_path):
    path, day = str(tmp_path), F.col("day")
    TableStore(spark, path).commit(Change("t", _rows(spark, (1, "a", 1), (2, "b", 1), (3, None, 1)), day))
    TableStore(spark, path).commit(Change("t", _rows(spark, (4, "b", 1)), day), seen=7)
    now = TableStore(spark, path)
    assert now.marks["seen"] == "7" and now.number == 2
    assert sorted(r.id for r in now.read("t", ROWS).collect()) == [1, 2, 3, 4]
    assert [r.id for r in now.read("t", ROWS, [store.NO_VALUE]).collect()] == [3]
    now.commit(Change("t", _rows(spark, (5, "b", 1)), day, replace=True, slots=["a", "b"]))
    assert sorted(r.id for r in TableStore(spark, path).read("t", ROWS).collect()) == [3, 5]
    assert TableStore(spark, path).read("other", ROWS).collect() == []


def test_staged_rows_are_read_before_the_commit_lists_them(spark, tmp_path):
    tables, day = StagedStore(spark, str(tmp_path)), F.col("day")
    some, none = (tables.staged(Change(name, rows, day)) for name, rows in (
        ("some", _rows(spark, (1, "a", 1), (2, None, 1))), ("none", _rows(spark).where("id = 0"))))
    assert sorted(r.id for r in some.rows.collect()) == [1, 2] and none.rows.collect() == []
    assert TableStore(spark, str(tmp_path)).slots("some") == []
    tables.commit(some, none)
    now = TableStore(spark, str(tmp_path))
    assert sorted(r.id for r in now.read("some").collect()) == [1, 2] and now.read("none").collect() == []


def test_slots_with_many_folders_are_joined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MOST_FOLDERS", 3)
    tables = TableStore(spark, str(tmp_path))
    for i in range(5):
        tables.commit(Change("t", _rows(spark, (i, "a", 1), (i + 10, f"own{i}", 1)), F.col("day")))
        assert len(tables._folders["t", "a"]) < 3
    assert sorted(r.id for r in tables.read("t", ROWS).collect()) == [*range(5), *range(10, 15)]


def test_two_writers_are_noticed(spark, tmp_path):
    one, two = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    for tables in (one, two):
        tables.commit(Change("t", _rows(spark, (1, "a", 1)), F.col("day")))
    with pytest.raises(RuntimeError, match="same time"):
        TableStore(spark, str(tmp_path))


def _resume(step, stop_after):
    """Run ``step`` again and again, stopped after its 1st, 2nd, ... write, until it gets through."""
    for n in range(1, 50):
        stop_after(n)
        try:
            step()
        except Stopped:
            continue
        stop_after(0)
        return n
    raise AssertionError("never got through")


def test_stopped_merges_resume_to_the_one_shot_result(spark, small_dir, tmp_path, stop_after):
    snaps = read_table(spark, small_dir, "post_snapshots")
    recent = dt.date(2024, 6, 1)
    events = read_table(spark, small_dir, "app_events").where(F.col("created_at_timestamp") >= F.lit(recent))
    halves = lambda df, key: [df.where(F.pmod(F.xxhash64(key), F.lit(2)) == b) for b in (0, 1)]
    posts, activity, active = (str(tmp_path / name) for name in ("posts", "activity", "active"))
    expected = spark_rows(IN.post_latest_metrics(snaps))
    for b, half in enumerate(halves(snaps, "created_at")):
        assert _resume(lambda: IN.upsert_post_latest(spark, posts, half), stop_after) > 3
    assert_same_rows(spark_rows(IN.read_post_latest(spark, posts)), expected)

    for b, half in enumerate(halves(events, "event_id")):
        _resume(lambda: INC.refresh_daily_activity(half, b, activity), stop_after)
        _resume(lambda: ST.refresh_daily_active_users(half, active), stop_after)
    assert_same_rows(spark_rows(INC.read_daily_activity(read_table(spark, small_dir, "users"), activity)),
                     spark_rows(jobs.user_daily_activity(spark, small_dir).where(F.col("activity_date") >= recent)))
    exact = {r.activity_date: r.dau for r in jobs.rolling_active_users(spark, small_dir).collect()
             if r.dau and r.activity_date >= recent}
    assert {r.activity_date: r.dau for r in ST.read_daily_active_users(spark, active).collect()
            if r.activity_date <= dt.date(2024, 6, 30)} == exact


def test_late_and_repeated_rows_leave_the_others_of_their_date(spark, tmp_path, stop_after):
    state = str(tmp_path)
    first = [event(1, 5, "App Launched", ts(2024, 5, 1, 8), length="1.5"),
             event(2, "anon-1", "App Launched", ts(2024, 5, 1, 9)),
             event(3, 5, "App Launched", ts(2024, 5, 2), length="soon")]
    late = [event(4, 6, "App Launched", ts(2024, 5, 1, 7)), first[0], first[2]]
    for export in (first, late, late):
        _resume(lambda: IN.load_app_events(table(spark, "app_events", export), state), stop_after)
    tables = TableStore(spark, state)
    assert sorted(r.event_id for r in ST.read_typed_events(spark, state).collect()) == [1, 2, 4]
    assert tables.slots("app_events") == ["2024-05-01"]
    bad = tables.read("quarantined_app_events", "event_id long, event_prop_session_length string")
    assert [tuple(r) for r in bad.collect()] == [(3, "soon")]

    pay = lambda i, day: (f"ch_{i}", 1, 2, money(5), None, ts(2024, 5, day))
    for export in ([pay(1, 1), pay(2, 2)], [pay(3, 1), pay(1, 1)]):
        IN.load_payments(table(spark, "payments", export), state)
    loaded = TableStore(spark, state).read("payments", "transaction_id string, prefix string, created_date date")
    assert sorted(map(tuple, loaded.collect())) == [
        (f"ch_{i}", "ch", dt.date(2024, 5, day)) for i, day in ((1, 1), (2, 2), (3, 1))]


def test_jobs_resume_in_their_folder(spark, tmp_path):
    """A second export adds to what the first one left; a user who leaves is left out at once."""
    base, state = tmp_path / "raw", str(tmp_path / "state")
    save = lambda name, rows: table(spark, name, rows).coalesce(1).write.mode("append").parquet(
        str(base / f"{name}.parquet"))
    save("users", [user(1, 1), user(2, 1)])
    save("app_events", [event(1, 1, "App Launched", ts(2024, 5, 1))])
    days = lambda: sorted((r.user_id, r.events) for r in jobs.stream_user_daily_activity(
        spark, str(base), state=state).collect())
    assert days() == [(1, 1)] == days()
    save("app_events", [event(1, 1, "App Launched", ts(2024, 5, 1)), event(2, 1, "App Launched", ts(2024, 5, 1)),
                        event(3, 2, "App Launched", ts(2024, 5, 1))])
    assert days() == [(1, 2), (2, 1)]


@pytest.fixture
def copies(monkeypatch):
    """Names of the intermediate tables that loads write."""
    names = []
    monkeypatch.setattr(IN, "stored", lambda rows, name, _stored=IN.stored: names.append(name) or _stored(rows, name))
    return names


def test_first_load_writes_events_without_a_copy(spark, tmp_path, copies):
    state, launched = str(tmp_path), "App Launched"
    rows = [event(1, 5, launched, ts(2024, 5, 1), length="1.5"), event(2, None, launched, ts(2024, 5, 2), length="soon"),
            event(1, 5, launched, ts(2024, 5, 1), length="soon"), event(3, "anon-1", None, None)]
    ids = lambda name: sorted(r.event_id for r in TableStore(spark, state).read(name).collect())
    IN.load_app_events(table(spark, "app_events", rows + rows), state)
    assert copies == [] and ids("app_events") == [1, 3] and ids("quarantined_app_events") == [1, 2]
    IN.load_app_events(table(spark, "app_events", [*rows, event(4, 5, launched, ts(2024, 5, 1))]), state)
    assert copies and ids("app_events") == [1, 3, 4] and ids("quarantined_app_events") == [1, 2]


def test_first_micro_batch_is_written_without_a_copy(spark, tmp_path, copies):
    source, state, progress = (str(tmp_path / name) for name in ("source", "state", "progress"))
    first = event(1, 5, "App Launched", ts(2024, 5, 1))
    for rows, ids in (([first, first], [1]), ([first, event(2, 5, "App Launched", ts(2024, 4, 30))], [1, 2])):
        assert copies == []
        table(spark, "app_events", rows).coalesce(1).write.mode("append").parquet(source)
        ST.stream_app_events_to_table(spark, source, state, progress)
        assert sorted(r.event_id for r in ST.read_typed_events(spark, state).collect()) == ids
    assert copies == ["app_events"]
