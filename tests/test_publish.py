"""Published versions per date, and the command line that keeps reports."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens import jobs
from cohortlens.__main__ import main
from cohortlens.operators import activity as A
from cohortlens.plans import publish as PB
from cohortlens.sources.store import TableStore
from cohortlens.sources.tables import TABLE_NAMES

from builders import event, money, table, ts, user
from conftest import assert_same_rows, spark_rows

MAY, JUNE = dt.date(2024, 5, 31), dt.date(2024, 6, 30)


@pytest.fixture
def raw(spark, tmp_path):
    """Write a small folder of raw tables; tables that aren't given are empty."""
    def write(name, **rows):
        folder = tmp_path / name
        for known in TABLE_NAMES:
            table(spark, known, rows.get(known, [])).coalesce(1).write.parquet(str(folder / f"{known}.parquet"))
        return str(folder)

    return write


def test_a_stop_shows_the_old_version_and_other_dates_stay(spark, raw, tmp_path, monkeypatch):
    rows = {"users": [user(1, 1, ts(2024, 5, 1)), user(2, 2, ts(2024, 5, 1))],
            "app_events": [event(1, 1, "App Launched", ts(2024, 5, 1))],
            "payments": [("ch_" + "x" * 24, 2, 1, money(5), None, ts(2024, 5, 2))]}
    old, out = raw("old", **rows), str(tmp_path / "out")
    grouped = []
    for step in ("activity_user_dates", "activity_user_days"):
        monkeypatch.setattr(A, step, lambda *args, _name=step, _step=getattr(A, step), **more: (
            grouped.append(_name) or _step(*args, **more)))
    counts = {(r.as_of, r.report_name): r.row_count for r in jobs.publish_reports(
        spark, old, [JUNE, MAY, JUNE], state=out).collect()}
    # Single events are grouped once for both dates: by user text, and by user id for activity and for ads.
    assert sorted(grouped) == ["activity_user_dates", "activity_user_days", "activity_user_days"]
    assert len(counts) == 2 * len(PB.REPORTS)
    assert counts[MAY, "cohort_retention"] == 31 and counts[JUNE, "cohort_retention"] == 61
    assert counts[MAY, "post_engagement"] == 0 and counts[MAY, "first_response"] == 0
    seen = lambda name, day: spark_rows(PB.read_report(spark, out, name, day))
    assert_same_rows(seen("cohort_ltv", JUNE), spark_rows(jobs.cohort_ltv(spark, old, JUNE)))
    before = {day: seen("cohort_retention", day) for day in (MAY, JUNE)}

    new = raw("new", **rows | {"users": [*rows["users"], user(3, 1, ts(2024, 4, 1))]})
    write, left = TableStore._write, [9]

    def stops(self, name, *args):
        left[0] -= 1
        if not left[0]:
            raise OSError("out of space")
        return write(self, name, *args)

    monkeypatch.setattr(TableStore, "_write", stops)
    with pytest.raises(OSError):
        jobs.publish_reports(spark, new, [JUNE], state=out)
    assert {day: seen("cohort_retention", day) for day in (MAY, JUNE)} == before
    jobs.publish_reports(spark, new, [JUNE], state=out)
    assert seen("cohort_retention", MAY) == before[MAY]
    assert_same_rows(seen("cohort_retention", JUNE), spark_rows(jobs.cohort_retention(spark, new, JUNE)))


def test_repeated_user_ids_stop_the_run_first(spark, raw, tmp_path):
    folder, out = raw("raw", users=[user(1, 1), user(1, 2)]), str(tmp_path / "out")
    with pytest.raises(Exception, match="repeated ids"):
        jobs.publish_reports(spark, folder, [JUNE], state=out)
    tables = TableStore(spark, out)
    assert not tables.slots("cohort_retention")
    checks = {r.check_name: r.failing_rows for r in tables.read("dimension_checks").collect()}
    assert checks["users_repeated_id"] == 2


def test_published_rows_equal_the_reports(spark, small_dir, tmp_path):
    out = str(tmp_path)
    found = {r.report_name: r.row_count for r in jobs.publish_reports(
        spark, small_dir, ["2024-05-31"], state=out).collect()}
    for name in PB.REPORTS:
        dated = {} if name in ("first_response", "post_engagement") else {"as_of": MAY}
        report = getattr(jobs, name)(spark, small_dir, **dated)
        assert found[name] == report.count(), name
        if name in ("retention_curve", "ltv_curve", "conversion_and_transactions"):
            assert_same_rows(spark_rows(PB.read_report(spark, out, name, MAY)), spark_rows(report))


def test_command_line_keeps_each_date(spark, raw, tmp_path, capsys):
    folder, out = raw("raw", users=[user(1, 1, ts(2024, 5, 30))]), str(tmp_path / "out")
    for day in ("2024-05-31", "2024-06-01", "2024-05-31"):
        assert main(["retention_curve", folder, out, "--as-of", day]) == 0
    kept = TableStore(spark, out)
    assert {s: kept.read("retention_curve", slots=[s]).count() for s in kept.slots("retention_curve")} == {
        "2024-05-31": 2, "2024-06-01": 3}
    main(["daily_registrations", folder, out])
    assert TableStore(spark, out).slots("daily_registrations") == ["all"]
    assert main(["--list"]) == 0 and "publish_reports" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["daily_registrations", folder, out, "--as-of", "2024-05-31"])
