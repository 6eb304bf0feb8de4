"""Single events are grouped in many small tasks, whatever their size in shuffle files."""

from __future__ import annotations

import re

from builders import event, table, ts
from cohortlens import jobs as J
from cohortlens.operators import activity as A
from cohortlens.plans import kpis as K


def events(spark):
    return table(spark, "app_events", [event(i, i % 5, "App Launched", ts(2024, 2, 1 + i % 7)) for i in range(70)])


def test_user_days_are_not_merged_into_few_tasks(spark):
    days = A.activity_user_days(events(spark))
    assert days.rdd.getNumPartitions() == A.event_tasks(days) >= 32
    assert days.count() == 35


def test_segment_report_keeps_the_tasks(spark, small_dir):
    report = J.dau_by_segment(spark, small_dir)
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()


def test_cohort_report_keeps_the_tasks(spark, small_dir):
    report = J.cohort_retention(spark, small_dir)
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()


def tasks_by_user(report):
    """Tasks of the joins of user-days with users, where their number is given."""
    plan = report._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\(user_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)}


def test_segment_report_joins_users_in_as_many_tasks(spark, small_dir):
    assert tasks_by_user(J.dau_by_segment(spark, small_dir)) == {A.event_tasks(events(spark))}


def test_cohort_report_joins_users_in_as_many_tasks(spark, small_dir):
    assert tasks_by_user(J.cohort_retention(spark, small_dir)) == {A.event_tasks(events(spark))}


def test_event_volume_deals_single_events_once(spark):
    rows = events(spark).unionByName(events(spark).limit(3)).unionByName(
        table(spark, "app_events", [event(100 + i, None, "App Launched", ts(2024, 2, 1)) for i in range(9)]))
    volume = K.event_volume_by_name(rows)
    assert "REPARTITION_BY_NUM" in volume._jdf.queryExecution().toString()
    found = {r.event_date.day: tuple(r)[2:] for r in volume.collect()}
    assert found[1][0] == 19 and found[1][2:] == (5, 9)
    assert sum(r[0] for r in found.values()) == 79 and sum(r[1] for r in found.values()) == 82
