"""Retention decay fit: exact recovery of a power law and agreement with numpy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from cohortlens import jobs as J
from cohortlens.plans.retention import retention_curve_fit

SCHEMA = ("registration_date date, days_since_registered int, eligible_instagram_tier string, "
          "eligible_cities string, retained_users bigint, eligible_users bigint")


def test_recovers_an_exact_power_law(spark):
    rows = []
    for tier, a, b in (("micro", 0.6, 0.5), ("macro", 0.8, 0.3)):
        for day in range(0, 41):
            # Two cohorts per tier; the younger one stops at day 20.
            for reg, size, last in ((dt.date(2024, 1, 1), 10**7, 40),
                                    (dt.date(2024, 1, 21), 3 * 10**7, 20)):
                if day <= last:
                    kept = size if day == 0 else round(size * a * day ** -b)
                    rows.append((reg, day, tier, "x", kept, size))
    # An odd tier with no retention after day 0 gets no fit but keeps its observed zeros.
    rows += [(dt.date(2024, 1, 1), d, None, "x", 0, 5) for d in range(0, 4)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = retention_curve_fit(df, horizon_days=60).collect()
    by = {}
    for r in out:
        by.setdefault(r["instagram_tier"], []).append(r)
    # All observed days and 60 more: 40, 40 and 3 days were observed.
    assert {k: len(v) for k, v in by.items()} == {"micro": 100, "macro": 100, None: 63}
    for tier, a, b in (("micro", 0.6, 0.5), ("macro", 0.8, 0.3)):
        first = by[tier][0]
        assert math.isclose(first["scale"], a, rel_tol=1e-4)
        assert math.isclose(first["decay"], b, rel_tol=1e-4)
        assert first["fit_days"] == 40
        for r in by[tier]:
            d = r["days_since_registered"]
            assert math.isclose(r["fitted_rate"], a * d ** -b, rel_tol=1e-4)
            if d > 40:
                assert r["observed_rate"] is None and r["eligible_users"] == 0
    none_rows = sorted(by[None], key=lambda r: r["days_since_registered"])
    assert none_rows[0]["decay"] is None and none_rows[0]["fitted_rate"] is None
    assert [r["observed_rate"] for r in none_rows[:3]] == [0.0, 0.0, 0.0]


def test_days_before_the_log_are_not_observed(spark):
    log_start = dt.date(2024, 1, 11)
    rows = []
    for reg in (dt.date(2024, 1, 1), dt.date(2024, 1, 11)):
        for day in range(0, 41):
            seen = reg + dt.timedelta(days=day) >= log_start
            rows.append((reg, day, "micro", "x", round(10**7 * 0.6 * max(day, 1) ** -0.5) * seen, 10**7))
    out = retention_curve_fit(spark.createDataFrame(rows, SCHEMA), 5, F.lit(log_start)).collect()
    assert len(out) == 45
    assert math.isclose(out[0]["scale"], 0.6, rel_tol=1e-4)
    assert math.isclose(out[0]["decay"], 0.5, rel_tol=1e-4)
    eligible = {r["days_since_registered"]: r["eligible_users"] for r in out}
    assert (eligible[9], eligible[10], eligible[41]) == (10**7, 2 * 10**7, 0)


def test_matches_weighted_polyfit_on_sample_tables(spark, medium_dir):
    curve = J.cohort_retention(spark, medium_dir).collect()
    events = spark.read.parquet(f"{medium_dir}/app_events.parquet")
    log_start = events.select(F.to_date(F.min("created_at_timestamp"))).first()[0]
    pooled = {}
    for r in curve:
        date = r["registration_date"] + dt.timedelta(days=r["days_since_registered"])
        if r["days_since_registered"] >= 1 and date >= log_start:
            key = (r["eligible_instagram_tier"], r["days_since_registered"])
            kept, size = pooled.get(key, (0, 0))
            pooled[key] = (kept + r["retained_users"], size + r["eligible_users"])
    fits = {r["instagram_tier"]: r for r in
            J.retention_curve_fit(spark, medium_dir).where("days_since_registered = 1").collect()}
    for tier in {t for t, _ in pooled}:
        pts = [(d, k / s, s) for (t, d), (k, s) in pooled.items() if t == tier and k > 0]
        got = fits[tier]
        if len(pts) < 2:
            assert got["decay"] is None
            continue
        x = np.log([p[0] for p in pts])
        y = np.log([p[1] for p in pts])
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt([p[2] for p in pts]))
        assert got["fit_days"] == len(pts)
        assert math.isclose(got["decay"], -slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got["scale"], math.exp(intercept), rel_tol=1e-6)
