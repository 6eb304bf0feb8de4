"""LTV forecast: features from a built ledger and exact recovery of planted growth."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from cohortlens.plans.forecast import EARLY_WEEKS, ltv_forecast_features, ltv_forecasts
from cohortlens.plans.ltv import user_weekly_ltv

LEDGER = ("transaction_id string, transaction_date date, user_id bigint, role_type string, "
          "revenue decimal(38,2)")
SEGMENTS = "user_id bigint, instagram_tier string"
FEATURES = ("user_id bigint, role_type string, first_transaction_date date, instagram_tier string, "
            + ", ".join(f"{c} double" for c in EARLY_WEEKS)
            + ", early_fees double, early_payment_days double, fees_26_weeks double")


def on(days: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=days)


def test_features_from_weekly_fees(spark):
    ledger = spark.createDataFrame([
        ("a", on(0), 1, "brand", Decimal("10.00")),
        ("b", on(0), 1, "brand", Decimal("5.00")),    # same day: one payment day
        ("c", on(15), 1, "brand", Decimal("20.00")),  # week 2
        ("d", on(100), 1, "brand", Decimal("7.00")),  # week 14
        ("e", on(200), 1, "brand", Decimal("1.00")),  # week 28: after the horizon
        ("f", on(0), 1, "creator", Decimal("3.00")),  # same user, other side
        ("g", on(180), 2, "creator", Decimal("4.00")),  # too recent for four weeks
    ], LEDGER)
    weekly = user_weekly_ltv(ledger, dt.date(2024, 7, 15), max_week=25)
    segments = spark.createDataFrame([(1, "Micro")], SEGMENTS)
    rows = {(r["user_id"], r["role_type"]): r
            for r in ltv_forecast_features(weekly, segments).collect()}
    assert set(rows) == {(1, "brand"), (1, "creator")}
    brand = rows[(1, "brand")]
    assert [brand[c] for c in EARLY_WEEKS] == [15.0, 0.0, 20.0, 0.0]
    assert (brand["early_fees"], brand["early_payment_days"]) == (35.0, 2.0)
    # Week 25 ends on day 182, before 2024-07-15: 35 + 7 is known.
    assert brand["fees_26_weeks"] == 42.0 and brand["instagram_tier"] == "Micro"
    assert rows[(1, "creator")]["fees_26_weeks"] == 3.0


def test_development_factor_recovers_planted_growth(spark):
    rng = random.Random(3)
    rows = []
    for uid in range(1, 1501):
        role = "brand" if uid % 2 else "creator"
        weeks = [round(rng.uniform(1, 100), 2) for _ in EARLY_WEEKS]
        early = sum(weeks)
        growth = 3.0 if role == "brand" else 2.0
        target = None if uid > 1400 else early * growth
        rows.append((uid, role, dt.date(2024, 1, 1), rng.choice(["Micro", "Macro"]), *weeks,
                     early, float(rng.randint(1, 20)), target))
    out = ltv_forecasts(spark.createDataFrame(rows, FEATURES)).collect()
    assert len(out) == len(rows)
    assert {r["split"] for r in out} == {"train", "holdout", "score"}
    for r in out:
        growth = 3.0 if r["role_type"] == "brand" else 2.0
        assert math.isclose(r["development_factor"], growth, rel_tol=1e-9)
        assert math.isclose(r["forecast_development"], r["early_fees"] * growth, rel_tol=1e-9)
        assert r["forecast_model"] is not None and r["forecast_model"] >= 0
    assert out[0]["holdout_mae_development"] < 1e-6
    mean_target = sum(r[-1] for r in rows if r[-1] is not None) / 1400
    assert out[0]["holdout_mae_model"] < 0.2 * mean_target
