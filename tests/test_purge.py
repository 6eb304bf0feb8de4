"""Deleted users' data goes; ledger and cohort reports stay the same."""

from __future__ import annotations

from cohortlens import jobs
from cohortlens.operators import ledger as LG
from cohortlens.plans import retention as RT
from cohortlens.plans.purge import PURGED
from cohortlens.sources.tables import TABLE_NAMES, Tables, read_table, table_path

from builders import event, table, ts, user
from conftest import assert_same_rows, spark_rows


def _save(spark, base, **rows):
    for name in TABLE_NAMES:
        table(spark, name, rows.get(name, [])).coalesce(1).write.parquet(table_path(base, name))


def test_rows_of_deleted_users_go(spark, tmp_path):
    base, out = str(tmp_path / "raw"), str(tmp_path / "out")
    gone = ts(2024, 6, 30, 23)
    _save(spark, base,
          users=[user(7, 1, deleted=gone, insight=70, account=700), user(8, 1, insight=80, account=700),
                 user(9, 1, deleted=ts(2024, 7, 1), insight=90), user(10, 2, deleted=gone, insight=80)],
          profile_insights=[(70, 1), (80, 1), (90, 1), (99, 1)],
          user_locations=[(7, 1, 1), (7, 1, 1), (8, 1, 1)],
          app_events=[event(1, "07", "x", gone), event(2, "7.0", "x", gone), event(3, "8", "x", gone, creator="7"),
                      event(4, None, "x", gone), event(5, "anon-7", "x", gone)],
          account_snapshots=[(700, None, "h", 1, None, gone), (700, 7, "h", 1, None, gone)],
          app_installs=[(1, 1, 10, gone), (2, 1, None, gone)])
    found = {r.table_name: (r.rows_before, r.removed_rows) for r in jobs.purge_deleted_users(
        spark, base, state=out).collect()}
    assert found == {"users": (4, 2), "profile_insights": (4, 1), "user_locations": (3, 2), "app_events": (5, 2),
                     "post_snapshots": (0, 0), "account_snapshots": (2, 1), "app_installs": (2, 1)}
    assert sorted(r.event_id for r in read_table(spark, out, "app_events").collect()) == [3, 4, 5]
    again = jobs.purge_deleted_users(spark, out, state=str(tmp_path / "again")).collect()
    assert sum(r.removed_rows for r in again) == 0


def test_reports_stay_the_same(spark, small_dir, tmp_path):
    removed = jobs.purge_deleted_users(spark, small_dir, state=str(tmp_path)).collect()
    assert sum(r.removed_rows for r in removed) > 0 and len(removed) == len(PURGED)
    old, new = Tables(spark, small_dir), Tables(spark, str(tmp_path))
    assert_same_rows(spark_rows(LG.fee_revenue_ledger(old.payments, new.users)),
                     spark_rows(LG.fee_revenue_ledger(old.payments, old.users)))
    retention = lambda t: spark_rows(RT.retention_report(
        t.users, t.profile_insights, t.user_locations, old.locations, t.app_events))
    assert_same_rows(retention(new), retention(old))
