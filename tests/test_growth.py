"""Growth, refund and campaign reports on hand-worked tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.operators.asof import with_last_known
from cohortlens.plans import active_bitmaps as AB
from cohortlens.plans import audience as AU
from cohortlens.plans import engagement as EN
from cohortlens.plans import kpis as K
from cohortlens.plans import length_sketches as LS
from cohortlens.plans import navigation as NV
from cohortlens.plans import refunds as RF
from cohortlens.plans.recommend import creator_recommendations
from cohortlens.sources.tables import read_table

from builders import event, money, table, ts, user
from conftest import assert_same_rows, spark_rows

D = dt.date


def charge(name: str, n: int = 0) -> str:
    """A made-up transaction id."""
    return f"{name}_{n:024d}"


def test_conversion_counts_users_for_as_long_as_they_were_seen(spark):
    # five brands registered 1 May, watched through 5 May; one more on 3 May
    segments = spark.createDataFrame(
        [(i, "brand", True, D(2024, 5, 1)) for i in range(5)] + [(5, "brand", True, D(2024, 5, 3)),
         (6, "brand", False, D(2024, 5, 1)), (7, "brand", True, D(2024, 4, 1))],
        "user_id long, role_type string, is_live boolean, registration_date date")
    ledger = spark.createDataFrame(
        [(0, "brand", D(2024, 5, 2)), (0, "brand", D(2024, 5, 4)), (1, "brand", D(2024, 5, 4)),
         (5, "brand", D(2024, 5, 2)), (5, "brand", D(2024, 5, 4)), (2, "brand", D(2024, 5, 6)),
         (3, "creator", D(2024, 5, 1))], "user_id long, role_type string, transaction_date date")
    payments = spark.createDataFrame([(ts(2024, 5, 1),)], "created_at timestamp")
    curve = AU.payment_conversion_curve(segments, ledger, payments, D(2024, 5, 5)).collect()
    share, expected = 1.0, []
    for day, (at_risk, converted) in enumerate([(6, 0), (6, 2), (4, 0), (4, 1), (3, 0)]):
        share *= 1 - converted / at_risk
        expected.append(("brand", day, at_risk, converted, 1 - share))
    assert_same_rows([tuple(r) for r in curve], expected)


def test_brands_return_by_week(spark):
    ledger = spark.createDataFrame(
        [(1, "brand", D(2024, 5, 1)), (1, "brand", D(2024, 5, 14)), (1, "brand", D(2024, 5, 8)),
         (2, "brand", D(2024, 5, 3)), (2, "brand", D(2024, 5, 3)), (3, "creator", D(2024, 5, 1)),
         (4, "brand", D(2024, 5, 20))], "user_id long, role_type string, transaction_date date")
    found = sorted(map(tuple, AU.brand_retention(ledger, D(2024, 5, 22)).collect()))
    # brand 1 has finished three weeks, brand 2 two, brand 4 none
    assert found == [(D(2024, 4, 28), 0, 2, 2, 1.0), (D(2024, 4, 28), 1, 2, 1, 0.5), (D(2024, 4, 28), 2, 1, 0, 0.0)]


def test_weeks_split_into_new_retained_returned_and_lost(spark):
    day = lambda e, user_id, d: event(e, user_id, "App Launched", ts(2024, 5, d))
    events = table(spark, "app_events", [day(1, 1, 5), day(1, 1, 5), day(2, 1, 13), day(3, "anon", 6), day(4, 2, 26),
                                         day(5, 1, 27), day(6, 1, 30)])
    found = sorted(map(tuple, AU.weekly_growth_accounting(events, D(2024, 6, 1)).collect()))
    assert found == [(D(2024, 5, 5), 2, 2, 0, 0, 0, None), (D(2024, 5, 12), 1, 0, 1, 0, 1, 0.0),
                     (D(2024, 5, 19), 0, 0, 0, 0, 1, 0.0), (D(2024, 5, 26), 2, 1, 0, 1, 0, None)]
    assert AU.weekly_growth_accounting(events.limit(0)).collect() == []


def test_shared_audiences_are_within_their_bound(spark, medium_dir):
    weeks = AU._active_weeks(read_table(spark, medium_dir, "app_events"), D(2024, 6, 30)).distinct().collect()
    users = {}
    for r in weeks:
        users.setdefault(r.week_start, set()).add(r.user_id)
    found = jobs.approx_audience_overlap(spark, medium_dir).collect()
    assert len(found) == len(users) * (len(users) - 1) // 2
    for r in found:
        either, shared = users[r.week_a] | users[r.week_b], users[r.week_a] & users[r.week_b]
        allowed = max(1, 0.03 * len(either))
        assert abs(r.either_users - len(either)) <= allowed and abs(r.shared_users - len(shared)) <= allowed


def test_refunds_of_a_charge(spark):
    users = table(spark, "users", [user(1, 2), user(2, 1), user(3, 2, is_test=True)])
    pay = lambda i, fee, day=1, payer=1: (i, payer, 2, None if fee is None else money(fee), None, ts(2024, 1, day))
    first, second, free, test = (charge("ch", i) for i in range(4))
    refunds = [charge("re", i) for i in range(3)]
    payments = table(spark, "payments", [
        pay(first, 10), pay(first, 10), pay(second, 4, 3), pay(free, None), pay(test, 5, payer=3),
        pay(refunds[0], -3), pay(refunds[1], -12, 20), pay(refunds[2], None)])
    amounts = table(spark, "payment_amounts", [
        (first, money(100), None), (first, money(100), None), (second, None, None), (refunds[0], money(30), first),
        (refunds[1], money(90), first), (refunds[2], money(7), None), (charge("ch", 9), money(1), None)])
    value = RF.gross_merchandise_value(payments, users, amounts).collect()
    assert list(map(tuple, value)) == [
        (D(2024, 1, 1), 3, 2, money(100), money(120), money(-20), money(10), 0.1)]
    ledger = jobs.LG.fee_revenue_ledger(payments, users)
    net = RF.ltv_net_of_refunds(ledger, payments, amounts, D(2024, 7, 1)).collect()
    assert list(map(tuple, net)) == [(1, "brand", D(2024, 1, 1), money(14), money(15), money(-1))]
    early = RF.ltv_net_of_refunds(ledger, payments, amounts, D(2024, 1, 10), weeks=1).collect()
    assert [(r.gross_fees, r.refunded_fees) for r in early] == [(money(14), money(3))]
    issues = {(r.transaction_id, r.issue): r.amount for r in RF.payment_reconciliation(payments, amounts).collect()}
    assert issues == {(second, "no_amount"): None, (free, "no_amount"): None, (test, "no_amount"): None,
                      (charge("ch", 9), "no_payment"): Decimal(1), (refunds[2], "unlinked_refund"): Decimal(7),
                      (first, "over_refunded"): Decimal(20)}


def test_campaigns_count_each_post_once(spark):
    deals = table(spark, "deals", [(1, 9, ts(2024, 1, 1), None), (2, 9, ts(2024, 1, 1), ts(2024, 1, 2)),
                                   (3, 8, ts(2024, 1, 1), None), (4, 7, ts(2024, 1, 1), None)])
    media = table(spark, "deal_media", [(1, "a", "tiktok"), (1, "a", "tiktok"), (2, "a", "tiktok"), (2, "b", "tiktok"),
                                        (3, "a", "tiktok"), (3, "c", "TikTok"), (3, "d", None)])
    shot = lambda post, author, plays, likes: (post, author, ts(2024, 1, 1), ts(2024, 1, likes), likes, None, plays, 0, None)
    posts = table(spark, "post_snapshots", [shot("a", 5, 10, 1), shot("a", None, 8, 3), shot("c", 6, 99, 1)])
    found = sorted(map(tuple, EN.campaign_results(deals, media, posts).collect()))
    assert found == [(7, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0), (8, 1, 1, 1, 1, 1, 10, 3, 0, 0, 0),
                     (9, 2, 2, 2, 1, 1, 10, 3, 0, 0, 0)]


def test_sessions_count_from_the_first_install(spark):
    creators = spark.createDataFrame([(1,), (2,)], "user_id long")
    installs = table(spark, "app_installs", [(1, 1, 1, ts(2024, 5, 3)), (2, 1, 1, ts(2024, 5, 1)), (3, 2, 2, ts(2024, 5, 1)),
                                             (4, 3, 9, ts(2024, 5, 1)), (5, 4, None, ts(2024, 5, 1))])
    activity = spark.createDataFrame(
        [(1, D(2024, 5, 2), 3), (2, D(2024, 5, 2), 0), (1, D(2024, 4, 30), 5)],
        "user_id long, activity_date date, sessions long")
    found = AU.sessions_since_install(creators, activity, installs, F.lit(D(2024, 5, 2)), D(2024, 5, 3))
    assert sorted(map(tuple, found.collect())) == [(D(2024, 5, 1), 1, 2, 2, 3, 1.5), (D(2024, 5, 1), 2, 2, 0, 0, 0.0)]


def test_last_known_values_of_a_hot_key(spark):
    pick = random.Random(8)
    key = lambda: "hot" if pick.random() < 0.8 else pick.choice(["a", "b"])
    history = [(key(), pick.randrange(500), pick.choice([None, pick.randrange(9)])) for _ in range(800)]
    questions = [(key(), pick.randrange(-5, 520), i) for i in range(1500)] + [(None, 5, -1), ("none", 5, -2)]
    found = with_last_known(
        spark.createDataFrame(questions, "k string, t long, v long").withColumnRenamed("v", "id").repartition(5),
        spark.createDataFrame(history, "k string, t long, v long"), "k", "t", "v").collect()
    assert len(found) == len(questions)
    for r in found:
        known = [(t, v) for k, t, v in history if k == r.k and t <= r.t and v is not None]
        assert r.v == (max(known)[1] if known else None)


def test_bitmaps_equal_the_exact_report_after_late_events(spark, small_dir, tmp_path):
    state = str(tmp_path)
    events = read_table(spark, small_dir, "app_events")
    late = F.pmod(F.xxhash64("event_id"), F.lit(3)) == 0
    for part in (events.where(~late), events.where(late), events.where(late)):
        AB.add_active_users(part, state)
    for as_of, days in ((D(2024, 6, 30), 30), (D(2024, 2, 1), 7)):
        expected = spark_rows(K.rolling_active_users(events, as_of, days))
        assert_same_rows(spark_rows(AB.rolling_active_users(spark, state, as_of, days)), expected)
    newest = AB.rolling_active_users(spark, state, D(2024, 6, 30), since=D(2024, 6, 29))
    assert_same_rows(spark_rows(newest), [r for r in spark_rows(K.rolling_active_users(events)) if r[0] >= D(2024, 6, 29)])


def test_no_events_give_no_dates(spark, tmp_path):
    AB.add_active_users(table(spark, "app_events", []), str(tmp_path))
    assert AB.rolling_active_users(spark, str(tmp_path), D(2024, 6, 30)).collect() == []


def test_monthly_lengths_from_daily_sketches(spark, tmp_path):
    """A month of merged sketches stays within 1 % of the ranks, with late and repeated batches."""
    pick = random.Random(1)
    lengths = [round(pick.lognormvariate(5, 1), 3) for _ in range(20_000)]
    events = table(spark, "app_events", [
        event(i, 1, "Session Concluded", ts(2024, 5, 1 + i % 30), length=str(n)) for i, n in enumerate(lengths)])
    late = F.col("event_id") % 4 == 0
    for part in (events.where(~late), events.where(late), events):
        LS.add_sessions(part, str(tmp_path))
    [month] = LS.monthly_session_lengths(spark, str(tmp_path)).collect()
    assert (month.month, month.sessions) == (D(2024, 5, 1), len(lengths))
    for share, found in ((0.25, month.p25_seconds), (0.5, month.p50_seconds), (0.75, month.p75_seconds), (0.9, month.p90_seconds)):
        assert abs(sum(n <= found for n in lengths) - share * len(lengths)) <= 0.01 * len(lengths)


def test_visits_end_after_a_pause(spark):
    at = lambda e, user_id, name, minute, second=0: event(e, user_id, name, ts(2024, 5, 1, minute // 60, minute % 60, second))
    events = table(spark, "app_events", [
        at(1, "a", "x", 0), at(1, "a", "x", 0), at(3, "a", "y", 30), at(2, "a", "x", 30), at(4, "a", "x", 60, 1),
        at(5, "b", "x", 5), at(6, None, "x", 5)])
    # a: x, x, y, then a pause of 30 minutes and a second, then x; b: x
    found = {(r.from_event, r.to_event): (r.transitions, r.users) for r in NV.navigation_flow(events).collect()}
    assert found == {(None, "x"): (3, 2), ("x", "x"): (1, 1), ("x", "y"): (1, 1), ("y", None): (1, 1), ("x", None): (2, 2)}


def test_recommended_creators(spark):
    hires = spark.createDataFrame([(1, 11), (1, 12), (2, 11), (2, 13), (3, 12), (3, 13), (3, 14), (4, 15), (1, 11)],
                                  "brand_id long, creator_id long")
    found = {(r.brand_id, r["rank"]): (r.creator_id, r.score) for r in creator_recommendations(hires, 2).collect()}
    # brand 1: creator 13 shares brand 2 with 11 and brand 3 with 12, each of two brands; 14 shares brand 3 with 12
    assert found[1, 1] == (13, 1.0) and found[1, 2] == (14, 0.707107)
    assert found[2, 1] == (12, 1.0) and found[3, 1] == (11, 1.0)
    assert not any(brand == 4 for brand, _ in found)


def test_recommendations_pass_on_only_the_best_of_each_block(spark):
    # Brand 0 hired 300 creators; 40 other brands share one of them and hired one of their own.
    hires = [(0, c) for c in range(300)] + [(b, b) for b in range(1, 41)] + [(b, 1000 + b) for b in range(1, 41)]
    hires = spark.createDataFrame(hires, "brand_id long, creator_id long")
    whole = creator_recommendations(hires, 3)
    assert "FlatMapCoGroupsInArrow" in whole._jdf.queryExecution().toString()
    rows = sorted(map(tuple, whole.collect()))
    assert [r for r in rows if r[0] == 7] == [(7, 1, 0, 0.707107), (7, 2, 41, 0.707107), (7, 3, 42, 0.707107)]
    assert [r[2] for r in rows if r[0] == 0] == [1001, 1002, 1003]
    assert sorted(map(tuple, creator_recommendations(hires, 3, block_rows=50).collect())) == rows
