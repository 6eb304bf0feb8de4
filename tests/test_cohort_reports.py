"""Hand-worked cases for retention, lifetime value and post engagement."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohortlens.operators import ledger as LG
from cohortlens.plans import engagement as EN
from cohortlens.plans import ltv as LV
from cohortlens.plans import retention as RT
from cohortlens.operators import profiles as PR

from builders import event, money, table, ts, user

D = dt.date


def _empty(spark, name):
    return table(spark, name, [])


def test_retention_golden(spark):
    users = table(spark, "users", [
        user(1, 1, ts(2024, 1, 1, 9)), user(2, 3, ts(2024, 1, 1, 23), is_test=None),
        user(4, 2, ts(2024, 1, 1)), user(3, 1, ts(2024, 1, 5))])
    events = table(spark, "app_events", [
        event(1, 1, "Session Concluded", ts(2024, 1, 1, 10), length="30"),
        event(2, 1, "Session Concluded", ts(2024, 1, 1, 11), length="45.5"),
        event(3, 1, "App Launched", ts(2024, 1, 3, 8)),
        event(4, 2, "Session Concluded", ts(2023, 12, 31, 8), length="99"),
        event(5, 2, "Unlisted", ts(2024, 1, 2, 8)),
        event(6, 2, "App Launched", ts(2024, 1, 3, 8), length="10"),
        event(7, 4, "App Launched", ts(2024, 1, 2, 8)),
        event(2, 1, "Session Concluded", ts(2024, 1, 1, 11), length="45.5"),
    ])
    out = RT.retention_report(users, _empty(spark, "profile_insights"),
                              _empty(spark, "user_locations"), _empty(spark, "locations"),
                              events, as_of=D(2024, 1, 3))
    rows = sorted(tuple(r) for r in out.collect())
    tier, city = "No Social Media verified", "Other City"
    assert rows == [
        (D(2024, 1, 1), 0, tier, city, 1, 2, 2, Decimal("75.500000000")),
        (D(2024, 1, 1), 1, tier, city, 0, 2, 0, Decimal("0E-9")),
        (D(2024, 1, 1), 2, tier, city, 2, 2, 0, Decimal("10.000000000")),
    ]


def test_retention_fails_on_malformed_length(spark):
    users = table(spark, "users", [user(1, 1, ts(2024, 1, 1))])
    events = table(spark, "app_events", [
        event(1, 1, "Session Concluded", ts(2024, 1, 1, 10), length="12s")])
    out = RT.user_daily_activity(users, events)
    try:
        out.collect()
    except Exception as exc:  # the query must fail, naming the bad value
        assert "malformed session length" in str(exc)
    else:
        raise AssertionError("a malformed session length must fail the run")


def _ltv_inputs(spark):
    users = table(spark, "users", [
        user(10, 2), user(11, 2), user(20, 1), user(21, 1, is_test=None)])
    pay = [
        ("ch_1", 10, 20, money(10), money(1), ts(2024, 1, 3)),
        ("py_2", 10, 20, money(5), money(0), ts(2024, 1, 3)),
        ("pi_3", 10, 20, money(20), money(0), ts(2024, 1, 10)),
        ("ch_4", 11, 20, money(30), money(0), ts(2024, 1, 5)),
        ("tr_5", 10, 20, money(9), money(4), ts(2024, 1, 7)),
        ("ch_6", 10, 21, money(99), money(0), ts(2024, 1, 2)),
        ("ch_7", 11, 20, money(0), money(0), ts(2024, 1, 4)),
        ("re_8", 11, 20, money(7), money(7), ts(2024, 1, 6)),
        ("ch_1", 10, 20, money(10), money(1), ts(2024, 1, 3)),
    ]
    return users, table(spark, "payments", pay)


def test_ltv_golden(spark):
    users, payments = _ltv_inputs(spark)
    ledger = LG.fee_revenue_ledger(payments, users)
    weekly = LV.user_weekly_ltv(ledger, as_of=D(2024, 1, 24))
    segments = PR.user_segments(users, _empty(spark, "profile_insights"),
                                _empty(spark, "user_locations"), _empty(spark, "locations"))
    rows = LV.order_cohort_report(LV.cohort_ltv(weekly, segments)).collect()
    got = [(r.role_type, r.first_transaction_week, r.week_number, r.transaction_week,
            r.eligible_users, r.users_with_second_transaction, r.total_cumulative_ltv,
            r.average_cumulative_ltv, r.second_transaction_rate, r.cohort_weekly_revenue)
           for r in rows]
    assert got == [
        ("creator", D(2024, 1, 7), 0, D(2024, 1, 7), 1, 0, money(4), 4.0, 0.0, money(4)),
        ("creator", D(2024, 1, 7), 1, D(2024, 1, 14), 1, 0, money(4), 4.0, 0.0, money(0)),
        ("brand", D(2023, 12, 31), 0, D(2023, 12, 31), 2, 0, money(45), 22.5, 0.0, money(45)),
        ("brand", D(2023, 12, 31), 1, D(2024, 1, 7), 2, 1, money(65), 32.5, 0.5, money(20)),
        ("brand", D(2023, 12, 31), 2, D(2024, 1, 14), 1, 1, money(35), 35.0, 1.0, money(0)),
    ]
    assert all(r.ltv_per_user == r.average_cumulative_ltv for r in rows)


def test_payment_exclusion_reasons_cover_every_row(spark):
    users, payments = _ltv_inputs(spark)
    report = {r.reason: r.rows for r in LG.payment_exclusion_report(payments, users).collect()}
    assert report == {"kept": 5, "repeated_row": 1, "test_party": 1, "no_fee": 1,
                      "unknown_prefix": 1}
    assert report["kept"] == LG.fee_revenue_ledger(payments, users).count()


def _engagement_inputs(spark, save=5, with_media=True, flavours=((7, 1), (7, 2))):
    posted = ts(2024, 1, 1, 12)
    users = table(spark, "users", [
        user(5, 1, gender=" Female", birthday=D(2000, 12, 31), account=55)])
    snaps = [
        # (date, likes, comments, shares, saves, plays)
        (ts(2024, 1, 7, 6), 999, 99, 99, 99, 9999),
        (ts(2024, 1, 8, 6), 100, 10, 5, save, 1000),
        (ts(2024, 1, 8, 6), 100, 10, 5, save, 1000),
        (ts(2024, 2, 1, 6), 999, 99, 99, 99, 9999),
        (ts(2024, 2, 2, 6), 999, 99, 99, 99, 9999),
        (ts(2024, 3, 31, 6), 90, 20, 8, None if save is None else 2, 3000),
        (ts(2024, 4, 1, 6), 999, 99, 99, 99, 9999),
    ]
    posts = table(spark, "post_snapshots", [
        ("m1", 5, posted, when, likes, comments, plays, shares, saves)
        for when, likes, comments, shares, saves, plays in snaps])
    accounts = table(spark, "account_snapshots", [
        (55, 5, "h5", 10000, 0.1, ts(2024, 1, 7, 1)),
        (55, 5, "h5", 10000, 0.1, ts(2024, 1, 8, 1)),
        (55, 5, "h5", 0, 0.2, ts(2024, 2, 2, 1)),
        (55, 5, "h5", 9000, 0.05, ts(2024, 3, 31, 1)),
        (55, 5, "h5", 20000, 0.3, ts(2024, 4, 1, 1)),
    ])
    media = table(spark, "deal_media", [(70, "m1", "tiktok")] if with_media else [])
    deals = table(spark, "deals", [(70, 7, ts(2023, 12, 1), None)])
    cf = table(spark, "campaign_flavours", list(flavours))
    pairs = EN.matured_snapshot_pairs(posts, accounts, users)
    return EN.post_engagement(pairs, media, deals, cf, _empty(spark, "user_locations"),
                              _empty(spark, "locations"))


def test_engagement_golden(spark):
    rows = sorted(_engagement_inputs(spark).collect(), key=lambda r: r.flavour_id)
    assert [r.flavour_id for r in rows] == [1, 2]
    for r in rows:
        assert (r.like_count, r.comment_count, r.share_count, r.save, r.play_count) == (
            100, 20, 8, 5, 3000)
        assert r.followers == 10000 and r.tiktok_tier == "Micro"
        assert r.post_maturity_days == 90
        assert r.date_post_data == D(2024, 3, 31) and r.date_followers_data == D(2024, 3, 31)
        assert r.age_when_posted == 24 and r.gender == "Female"
        assert r.post_engagement_rate == 0.0133


def test_engagement_variants(spark):
    assert _engagement_inputs(spark, with_media=False).count() == 0
    no_flavour = _engagement_inputs(spark, flavours=()).collect()
    assert len(no_flavour) == 1 and no_flavour[0].flavour_id is None
    no_save = _engagement_inputs(spark, save=None).collect()
    assert all(r.post_engagement_rate is None for r in no_save)
