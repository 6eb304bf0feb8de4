"""Scoring and graph reports on tables with nulls, repeated rows and repeated keys.

Each report must keep one row per entity whatever the joins meet, and score
every entity it keeps.
"""

from __future__ import annotations

import pytest

from cohortlens import jobs as J

KEYS = {
    "churn_prediction": ("user_id",),
    "ltv_forecast": ("user_id", "role_type"),
    "creator_clustering": ("user_id",),
    "response_likelihood_model": ("event_prop_lwt_id",),
    "creator_influence_rank": ("user_id",),
    "marketplace_components": ("user_id",),
    "retention_curve_fit": ("instagram_tier", "days_since_registered"),
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_entity(spark, odd_dir, name):
    rows = getattr(J, name)(spark, odd_dir).collect()
    keys = [tuple(r[c] for c in KEYS[name]) for r in rows]
    assert rows, name
    assert len(keys) == len(set(keys)), name


def test_engagement_model_keeps_every_report_row(spark, odd_dir):
    # The engagement report's key includes author details the model does not use, so
    # rows are matched by count and by post and flavour multiset.
    report = J.post_engagement(spark, odd_dir).collect()
    scored = J.engagement_rate_model(spark, odd_dir).collect()
    assert sorted((r["media_id"], r["flavour_id"] or -1) for r in report) == sorted(
        (r["media_id"], r["flavour_id"] or -1) for r in scored)
    assert all(r["predicted_engagement_rate"] is not None for r in scored)


def test_every_kept_creator_is_scored(spark, odd_dir):
    rows = J.churn_prediction(spark, odd_dir).collect()
    assert all(r["churn_probability"] is not None for r in rows)
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)


def test_influence_scores_sum_to_one(spark, odd_dir):
    total = sum(r["score"] for r in J.creator_influence_rank(spark, odd_dir).collect())
    assert abs(total - 1.0) < 1e-6
