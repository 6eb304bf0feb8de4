"""Engagement-rate model: early snapshot metrics and held-out fit on a planted relation."""

from __future__ import annotations

import math
import random

from builders import table, ts, user

from cohortlens.plans.engagement_model import (
    METRICS, early_post_metrics, engagement_features, engagement_predictions,
    with_early_followers)

ENGAGEMENT = ("media_id string, user_id bigint, flavour_id bigint, gender string, "
              "tiktok_tier string, age_when_posted int, followers bigint, "
              "post_engagement_rate double")


def test_early_metrics_use_first_days_only(spark):
    snaps = table(spark, "post_snapshots", [
        ("m1", 1, ts(2024, 3, 1, 10), ts(2024, 3, 1, 12), 5, 1, 50, 0, 0),
        ("m1", 1, ts(2024, 3, 1, 10), ts(2024, 3, 1, 12), 5, 1, 50, 0, 0),   # copy of a fetch
        ("m1", 1, ts(2024, 3, 1, 10), ts(2024, 3, 4, 23), 9, 2, 70, 1, 3),   # day 3: early
        ("m1", 1, ts(2024, 3, 1, 10), ts(2024, 3, 5, 1), 99, 9, 999, 9, 9),  # day 4: too late
        ("m2", 2, ts(2024, 3, 1, 10), ts(2024, 3, 20), 1, 1, 1, 1, 1),
    ])
    rows = {r["media_id"]: r for r in early_post_metrics(snaps).collect()}
    assert set(rows) == {"m1"}
    assert [rows["m1"][f"early_{m}"] for m in METRICS] == [9, 2, 70, 1, 3]
    engagement = spark.createDataFrame([
        ("m1", 1, 7, "Female", "Micro", 25, 1000, 0.1),
        ("m2", 2, None, None, None, None, None, 0.2),
    ], ENGAGEMENT)
    feats = {r["media_id"]: r for r in engagement_features(engagement, snaps).collect()}
    assert feats["m1"]["has_early_snapshot"] == 1.0
    assert math.isclose(feats["m1"]["log_early_play_count"], math.log1p(70))
    m2 = feats["m2"]
    assert (m2["has_early_snapshot"], m2["log_early_like_count"], m2["flavour"], m2["gender"]) == (
        0.0, 0.0, "none", "unknown")


def test_followers_of_later_weeks_are_not_used(spark):
    posts = table(spark, "post_snapshots", [("m1", 1, ts(2024, 3, 1, 10), ts(2024, 3, 20), 1, 1, 1, 1, 1),
                                            ("m2", 2, ts(2024, 3, 1), ts(2024, 3, 20), 1, 1, 1, 1, 1)])
    accounts = table(spark, "account_snapshots", [
        (7, 1, "h", n, None, ts(2024, *day)) for n, day in ((9_000, (2, 1)), (20_000, (3, 4)), (900_000, (3, 5, 1)))])
    users = table(spark, "users", [user(1, 1, account=7), user(2, 1, account=8)])
    engagement = spark.createDataFrame([("m1", 1, 7, "Female", "Macro", 25, 900_000, 0.1),
                                        ("m2", 2, 7, "Female", "Macro", 25, 900_000, 0.1)], ENGAGEMENT)
    early = with_early_followers(engagement, posts, accounts, users)
    assert {r.media_id: (r.followers, r.tiktok_tier) for r in early.collect()} == {
        "m1": (20_000, "Micro"), "m2": (None, None)}


FEATURES = ("media_id string, user_id bigint, flavour_id bigint, gender string, tiktok_tier string, "
            "flavour string, age_when_posted double, log_followers double, "
            "has_early_snapshot double, "
            + ", ".join(f"log_early_{m} double" for m in METRICS) + ", engagement_rate double")


def test_planted_relation_is_recovered_on_held_out_posts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(2000):
        likes = rng.uniform(0, 8)
        flavour = rng.choice(["1", "2"])
        log_rate = 0.05 * likes + (0.2 if flavour == "2" else 0.0)
        rows.append((f"m{i}", i, int(flavour), "Female", "Micro", flavour, 30.0,
                     rng.uniform(5, 12), 1.0, likes, 0.0, rng.uniform(0, 9), 0.0, 0.0,
                     math.expm1(log_rate)))
    out = engagement_predictions(spark.createDataFrame(rows, FEATURES)).collect()
    assert len(out) == len(rows)
    assert out[0]["holdout_r2"] > 0.97 and out[0]["holdout_rmse"] < 0.05
    for r in out:
        assert math.isclose(math.log1p(r["predicted_engagement_rate"]),
                            math.log1p(r["engagement_rate"]), abs_tol=0.1)
