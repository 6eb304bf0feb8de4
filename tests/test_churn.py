"""Churn scoring: exact first-week features and held-out accuracy on a known rule."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlens.plans.churn import (
    NUMERIC_FEATURES, churn_features, churn_prediction, churn_scores)

AS_OF = dt.date(2024, 6, 30)
MEMBERS = "user_id bigint, registration_date date, instagram_tier string, cities string"
ACTIVITY = ("user_id bigint, activity_date date, events bigint, sessions bigint, "
            "session_length int")
LEDGER = "user_id bigint, role_type string, transaction_date date"
FEATURES = (MEMBERS + ", " + ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
            + ", churned boolean")


def day(n: int, base: dt.date = dt.date(2024, 1, 1)) -> dt.date:
    return base + dt.timedelta(days=n)


def test_first_week_features_and_labels(spark):
    reg = dt.date(2024, 1, 1)
    members = spark.createDataFrame([
        (1, reg, "Micro", "Berlin"),
        (2, reg, None, None),                          # no activity at all, no tier
        (3, dt.date(2024, 6, 1), "Micro", "Berlin"),   # week complete, outcome not yet known
        (4, dt.date(2024, 6, 28), "Micro", "Berlin"),  # first week not complete: left out
    ], MEMBERS)
    activity = spark.createDataFrame([
        (1, day(-1), 9, 9, 9),       # before registration: ignored
        (1, day(0), 2, 1, 30),
        (1, day(1), 3, 0, None),
        (1, day(6), 1, 1, 12),
        (1, day(7), 5, 5, 5),        # second week: ignored
        (1, day(60), 1, 0, 0),       # after the outcome window: not activity in it
        (3, day(2, dt.date(2024, 6, 1)), 4, 2, 100),
    ], ACTIVITY)
    ledger = spark.createDataFrame([
        (1, "creator", day(3)), (1, "creator", day(3)), (1, "brand", day(3)),
        (1, "creator", day(8)),
    ], LEDGER)
    rows = {r["user_id"]: r for r in churn_features(members, activity, ledger, AS_OF).collect()}
    assert set(rows) == {1, 2, 3}
    one = rows[1]
    assert [one[c] for c in NUMERIC_FEATURES] == [3.0, 6.0, 2.0, 42.0, 2.0, 1.0]
    assert one["churned"] is True
    two = rows[2]
    assert [two[c] for c in NUMERIC_FEATURES] == [0.0] * 6
    assert (two["instagram_tier"], two["cities"], two["churned"]) == ("unknown", "unknown", True)
    assert rows[3]["churned"] is None and rows[3]["first_week_events"] == 4.0


def test_creators_from_before_the_log_have_no_label(spark):
    members = spark.createDataFrame(
        [(1, dt.date(2023, 12, 31), "Micro", "Berlin"), (2, day(0), "Micro", "Berlin")], MEMBERS)
    nothing = spark.createDataFrame([], ACTIVITY), spark.createDataFrame([], LEDGER)
    rows = churn_features(members, *nothing, AS_OF, F.lit(day(0))).collect()
    assert {r["user_id"]: r["churned"] for r in rows} == {1: None, 2: True}
    scored = churn_prediction(members, *nothing, AS_OF, F.lit(day(0))).collect()
    assert {r["user_id"]: r["split"] for r in scored}[1] == "score"


def test_holdout_auc_on_a_planted_rule(spark):
    rng = random.Random(7)
    rows = []
    for uid in range(1, 3001):
        active_days = rng.randint(0, 7)
        churned = active_days < 3
        if rng.random() < 0.05:
            churned = not churned
        rows.append((uid, dt.date(2024, 1, 1), rng.choice(["Micro", "Macro"]), "Berlin",
                     float(active_days), float(active_days * rng.randint(1, 5)),
                     float(rng.randint(0, active_days)), float(rng.randint(0, 600)), 0.0,
                     float(active_days > 0), churned))
    rows.append((9999, dt.date(2024, 6, 1), "Micro", "Berlin", 5.0, 9.0, 2.0, 60.0, 0.0, 1.0,
                 None))
    scored = churn_scores(spark.createDataFrame(rows, FEATURES)).collect()
    assert len(scored) == len(rows)
    splits = {r["split"] for r in scored}
    assert splits == {"train", "holdout", "score"}
    auc = scored[0]["holdout_auc"]
    assert auc > 0.9, auc
    by_user = {r["user_id"]: r for r in scored}
    assert by_user[9999]["split"] == "score" and by_user[9999]["churn_probability"] < 0.5
    low = [r["churn_probability"] for r in scored if r["first_week_active_days"] == 0]
    high = [r["churn_probability"] for r in scored if r["first_week_active_days"] == 7]
    assert min(low) > max(high)


def test_no_model_without_both_outcomes(spark):
    rows = [(u, dt.date(2024, 1, 1), "Micro", "Berlin", 1.0, 1.0, 0.0, 0.0, 0.0, 1.0, True)
            for u in range(1, 50)]
    scored = churn_scores(spark.createDataFrame(rows, FEATURES)).collect()
    assert len(scored) == 49
    assert all(r["churn_probability"] is None and r["holdout_auc"] is None for r in scored)
