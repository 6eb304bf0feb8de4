"""Dashboard metrics against brute-force answers, and approximate reports within their bounds."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from cohortlens import jobs
from cohortlens.operators import activity as A
from cohortlens.plans import kpis as K
from cohortlens.plans import retention as RT
from cohortlens.sources.tables import read_table

from builders import event, table, ts
from conftest import assert_same_rows, spark_rows

D = dt.date


def _brute_rolling(user_days, as_of, days):
    first = min(d for _, d in user_days)
    out = {}
    d = first
    while d <= as_of:
        lo = d - dt.timedelta(days=days - 1)
        dau = len({u for u, x in user_days if x == d})
        mau = len({u for u, x in user_days if lo <= x <= d})
        out[d] = (dau, mau)
        d += dt.timedelta(days=1)
    return out


def test_rolling_active_users_matches_brute_force(spark):
    # anonymous ids count, names must match exactly, repeats change nothing
    rows = [
        event(1, "7", "App Launched", ts(2024, 1, 1)),
        event(2, "7", "App Launched", ts(2024, 1, 3)),
        event(3, "anon-1", "HOME_TAB_SCREEN_VIEW", ts(2024, 1, 3)),
        event(4, "8", "App Launched ", ts(2024, 1, 4)),
        event(5, "8", "WALLET_SCREEN_VIEW", ts(2024, 1, 9)),
        event(6, "7", "Session Concluded", ts(2024, 1, 12)),
        event(7, None, "App Launched", ts(2024, 1, 5)),
        event(8, "9", "App Launched", ts(2024, 1, 20)),
        event(5, "8", "WALLET_SCREEN_VIEW", ts(2024, 1, 9)),
    ]
    events = table(spark, "app_events", rows)
    as_of, days = D(2024, 1, 25), 5
    got = {r.activity_date: (r.dau, r.mau)
           for r in K.rolling_active_users(events, as_of, days).collect()}
    user_days = {("7", D(2024, 1, 1)), ("7", D(2024, 1, 3)), ("anon-1", D(2024, 1, 3)),
                 ("8", D(2024, 1, 9)), ("7", D(2024, 1, 12)), ("9", D(2024, 1, 20))}
    assert got == _brute_rolling(user_days, as_of, days)


def test_calendar_stickiness_month_counts(spark):
    events = table(spark, "app_events", [
        event(1, "1", "App Launched", ts(2024, 1, 30)),
        event(2, "2", "App Launched", ts(2024, 1, 31)),
        event(3, "1", "App Launched", ts(2024, 2, 1)),
    ])
    got = {r.activity_date: (r.dau, r.mau, r.stickiness)
           for r in K.calendar_stickiness(events, D(2024, 2, 2)).collect()}
    assert got == {D(2024, 1, 30): (1, 2, 0.5), D(2024, 1, 31): (1, 2, 0.5),
                   D(2024, 2, 1): (1, 1, 1.0), D(2024, 2, 2): (0, 1, 0.0)}


def test_user_days_at_hand_give_the_same_reports(spark):
    """Days after the reporting date, repeats, and events without a user or a time change nothing."""
    launched, repeated = "App Launched", event(2, "7", "App Launched", ts(2024, 1, 20))
    events = table(spark, "app_events", [
        event(1, "7", launched, ts(2024, 1, 2)), repeated, repeated, event(3, "7", launched, ts(2024, 2, 3)),
        event(4, "anon-1", launched, ts(2024, 1, 31)), event(5, "anon-1", launched, ts(2024, 3, 30)),
        event(6, None, launched, ts(2024, 1, 3)), event(7, "7", launched, None),
        event(8, "8", "AD_IMPRESSION", ts(2024, 1, 21)), event(9, "8", "AD_IMPRESSION", ts(2024, 2, 1))])
    days = K.adjacent_user_days(A.activity_user_dates(events))
    for as_of in (D(2024, 1, 1), D(2024, 1, 31), D(2024, 2, 4)):
        for report in (K.rolling_active_users, K.calendar_stickiness):
            assert_same_rows(spark_rows(report(events, as_of, user_days=days)), spark_rows(report(events, as_of)))
    members = spark.createDataFrame([(8, D(2024, 1, 20), "Nano", None)],
                                    "user_id long, registration_date date, instagram_tier string, cities string")
    assert_same_rows(
        spark_rows(RT.ads_per_eligible_user(members, events, D(2024, 1, 31), ads=RT.ad_user_days(events))),
        spark_rows(RT.ads_per_eligible_user(members, events, D(2024, 1, 31))))


def test_curves_from_pooled_retention(spark):
    retention = spark.createDataFrame(
        [(0, 2, 4, 3), (0, 1, 1, 5), (1, 0, 4, 0), (None, 1, 2, None)],
        "days_since_registered int, retained_users long, eligible_users long, sessions_number_of_retained_users long")
    for curve in (RT.retention_curve, RT.sessions_by_install_age):
        for rows in (retention, retention.limit(0)):
            assert_same_rows(spark_rows(curve(RT.pooled_retention(rows))), spark_rows(curve(rows)))


@pytest.fixture(scope="module")
def exact_rolling(spark, medium_dir):
    return {r.activity_date: (r.dau, r.mau)
            for r in jobs.rolling_active_users(spark, medium_dir).collect()}


def test_approx_rolling_within_three_percent(spark, medium_dir, exact_rolling):
    approx = {r.activity_date: (r.dau_estimate, r.mau_estimate)
              for r in jobs.approx_rolling_active_users(spark, medium_dir).collect()}
    assert approx.keys() == exact_rolling.keys()
    for d, (dau, mau) in exact_rolling.items():
        est_dau, est_mau = approx[d]
        assert abs(est_dau - dau) <= 0.03 * dau and abs(est_mau - mau) <= 0.03 * mau


def test_approx_distinct_users_within_five_percent(spark, medium_dir):
    exact = {(r.event_date, r.event_name): (r.users, r.events)
             for r in jobs.event_volume_by_name(spark, medium_dir).collect()}
    approx = {(r.event_date, r.event_name): (r.users_estimate, r.events)
              for r in jobs.approx_distinct_users_by_event(spark, medium_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, (users, events) in exact.items():
        est, est_events = approx[key]
        assert est_events == events
        assert abs(est - users) <= 0.05 * users


def test_heavy_hitters_are_exactly_the_heavy_users(spark, medium_dir):
    raw = read_table(spark, medium_dir, "app_events").select("event_id", "user_id").distinct()
    rows = raw.collect()
    n = len(rows)
    counts = collections.Counter(r.user_id for r in rows if r.user_id is not None)
    share = 0.01
    got = {r.user_id: r.est_events for r in jobs.heavy_hitter_users(spark, medium_dir).collect()}
    must = {u for u, c in counts.items() if c >= share * n}
    assert must <= got.keys()
    for u, est in got.items():
        assert counts[u] >= 0.9 * share * n
        assert abs(est - counts[u]) <= 0.001 * n


def test_stratified_sample_is_reproducible_and_proportional(spark, medium_dir):
    first = jobs.stratified_event_sample(spark, medium_dir, fraction=0.05, seed=7)
    again = jobs.stratified_event_sample(spark, medium_dir, fraction=0.05, seed=7)
    ids = [r.event_id for r in first.collect()]
    assert sorted(ids) == sorted(r.event_id for r in again.collect())
    assert len(ids) == len(set(ids))
    population = read_table(spark, medium_dir, "app_events").dropDuplicates(["event_id"])
    per_name = {r.event_name: r["count"] for r in population.groupBy("event_name").count().collect()}
    sampled = {r.event_name: r["count"] for r in first.groupBy("event_name").count().collect()}
    for name, n in per_name.items():
        expected = n * 0.05
        assert abs(sampled.get(name, 0) - expected) <= 4 * math.sqrt(expected) + 1


def test_approx_quantiles_rank_error(spark, medium_dir):
    engagement = jobs.post_engagement(spark, medium_dir)
    rates: dict = collections.defaultdict(list)
    for r in engagement.collect():
        if r.post_engagement_rate is not None:
            rates[r.tiktok_tier].append(r.post_engagement_rate)
    for r in jobs.approx_engagement_quantiles(spark, medium_dir).collect():
        values = sorted(rates[r.tiktok_tier])
        n = len(values)
        assert r.n == n and r.min_rate == values[0] and r.max_rate == values[-1]
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
