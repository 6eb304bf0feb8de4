"""Response likelihood: point-in-time fee history and held-out accuracy on a planted rule."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.plans.response_model import response_features, response_scores

UTC = dt.timezone.utc
RESPONSES = ("event_prop_lwt_id string, creator_id decimal(38,9), first_event string, "
             "first_event_time timestamp, countries string, cities string, "
             "influencer_response_status string")
SEGMENTS = "user_id bigint, instagram_tier string, role_type string, registration_date date"
LEDGER = "user_id bigint, role_type string, transaction_date date"


def when(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def test_prior_fees_count_only_earlier_months(spark):
    responses = spark.createDataFrame([
        ("t1", Decimal(7), "OFFER", when(2024, 3, 10), "USA", "NYC", "Influencer answered"),
        ("t2", Decimal(7), "OFFER", when(2024, 5, 2), "USA", "NYC", "No answer"),
        ("t3", Decimal(8), "CHAT", when(2024, 5, 2, 0), None, None, "Influencer answered"),
        ("t4", Decimal("7.5"), "OFFER", when(2024, 5, 2), "USA", "NYC", "No answer"),  # no id
        ("t5", Decimal(7), "OFFER", when(2024, 8, 9), "USA", "NYC", "No answer"),  # after all fees
        ("t6", Decimal(7), "OFFER", when(2023, 12, 9), "USA", "NYC", "No answer"),  # before them
    ], RESPONSES)
    segments = spark.createDataFrame([(7, "Micro", "influencer", dt.date(2024, 3, 1))], SEGMENTS)
    ledger = spark.createDataFrame([
        (7, "creator", dt.date(2024, 1, 5)), (7, "creator", dt.date(2024, 1, 20)),
        (7, "creator", dt.date(2024, 3, 1)),   # same month as t1: not before it
        (7, "brand", dt.date(2024, 2, 1)),     # not a creator fee
        (7, "creator", dt.date(2024, 6, 1)),   # after every thread
    ], LEDGER)
    rows = {r["event_prop_lwt_id"]: r for r in
            response_features(responses, segments, ledger).collect()}
    assert set(rows) == {"t1", "t2", "t3", "t5", "t6"}
    assert rows["t5"]["prior_fee_entries"] == 4.0 and rows["t6"]["prior_fee_entries"] == 0.0
    assert rows["t1"]["prior_fee_entries"] == 2.0 and rows["t2"]["prior_fee_entries"] == 3.0
    assert rows["t1"]["account_age_days"] == 9.0 and rows["t1"]["answered"] is True
    t3 = rows["t3"]
    assert (t3["prior_fee_entries"], t3["instagram_tier"], t3["countries"]) == (0.0, "unknown",
                                                                                "unknown")
    assert abs(t3["hour_sin"]) < 1e-12 and abs(t3["hour_cos"] - 1.0) < 1e-12
    assert rows["t2"]["weekday"] == "Thu"


def test_brands_are_no_creators_and_late_threads_have_no_label(spark):
    responses = spark.createDataFrame([
        ("t1", Decimal(7), "OFFER", when(2024, 3, 10), "USA", "NYC", "No answer"),
        ("t2", Decimal(9), "OFFER", when(2024, 3, 28), "USA", "NYC", "No answer"),
    ], RESPONSES)
    segments = spark.createDataFrame([(7, "Micro", "brand", dt.date(2024, 3, 1)),
                                      (9, "Micro", "creator", dt.date(2024, 3, 1))], SEGMENTS)
    rows = response_features(responses, segments, spark.createDataFrame([], LEDGER),
                             F.lit(when(2024, 3, 31))).orderBy("event_prop_lwt_id").collect()
    found = [(r["instagram_tier"], r["role_type"], r["cities"], r["account_age_days"],
              r["answered"]) for r in rows]
    assert found == [("unknown", "unknown", "unknown", 0.0, False),
                     ("Micro", "creator", "NYC", 27.0, None)]


FEATURES = ("event_prop_lwt_id string, user_id bigint, first_event string, weekday string, "
            "instagram_tier string, role_type string, countries string, cities string, "
            "account_age_days double, prior_fee_entries double, hour_sin double, "
            "hour_cos double, answered boolean")


def test_holdout_auc_on_a_planted_rule(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        tier = rng.choice(["Micro", "Macro", "Nano"])
        prior = float(rng.randint(0, 10))
        answered = (tier != "Nano" and prior >= 3) if rng.random() > 0.05 else rng.random() < 0.5
        rows.append((f"t{i}", i, "OFFER", rng.choice(["Mon", "Tue"]), tier, "influencer", "USA",
                     "NYC", float(rng.randint(0, 500)), prior, 0.0, 1.0, answered))
    out = response_scores(spark.createDataFrame(rows, FEATURES)).collect()
    assert len(out) == len(rows)
    assert {r["split"] for r in out} == {"train", "holdout"}
    assert out[0]["holdout_auc"] > 0.9
