"""Churn scoring of new creators from their first week.

A live creator churns when they have no activity event in days 30 to 59 after
registration. The model sees only days 0 to 6: active days, activity events,
concluded sessions, session time and creator fee entries, plus the follower
tier and metro bucket. Features are one row per creator built with grouped
aggregates over user-days (no per-event rows reach the model), then a Spark ML
logistic regression is fitted on the creators whose outcome is already
observable and applied to everyone with a complete first week.

Creators are split into training and held-out sets by a hash of their id, so a
rerun or a recomputed partition puts every creator on the same side. The
held-out area under the ROC curve is reported with every row so a consumer can
see how far to trust the scores. Fitting iterates over the feature table, which
is checkpointed to the session's checkpoint folder first so each pass reads it
rather than recomputing the joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import dates as D
from cohortlens.plans import modeling as M
from cohortlens.session import checkpoint_dir

# Days since registration: the first week the model sees, the window that decides churn.
FIRST_WEEK_LAST_DAY = 6
OUTCOME_FIRST_DAY = 30
OUTCOME_LAST_DAY = 59

NUMERIC_FEATURES = ("first_week_active_days", "first_week_events", "first_week_sessions",
                    "first_week_session_seconds", "first_week_fee_entries", "active_on_day_one")
CATEGORICAL_FEATURES = ("instagram_tier", "cities")


def churn_features(members: DataFrame, activity: DataFrame, ledger: DataFrame,
                   as_of, log_start: Column | None = None) -> DataFrame:
    """One row per member with a complete first week, its features and, where known, the label.

    Members who registered before ``log_start``, the first date of the event log, have no
    label: their first days, and perhaps the outcome, were never recorded.

    ``members``: ``user_id, registration_date, instagram_tier, cities``;
    ``activity``: per user-day ``user_id, activity_date, events, sessions,
    session_length``; ``ledger``: fee entries with ``user_id, role_type,
    transaction_date``.
    """
    as_of = D.as_date(as_of)
    people = members.select("user_id", "registration_date", "instagram_tier", "cities").where(
        F.date_add("registration_date", FIRST_WEEK_LAST_DAY) <= F.lit(as_of))
    day = F.datediff("activity_date", "registration_date")
    in_week = day.between(0, FIRST_WEEK_LAST_DAY)
    in_outcome = day.between(OUTCOME_FIRST_DAY, OUTCOME_LAST_DAY)
    usage = (
        activity.join(people.select("user_id", "registration_date"), "user_id")
        .where(day.between(0, OUTCOME_LAST_DAY))
        .groupBy("user_id")
        .agg(
            F.count_if(in_week).alias("first_week_active_days"),
            F.sum(F.when(in_week, F.col("events"))).alias("first_week_events"),
            F.sum(F.when(in_week, F.col("sessions"))).alias("first_week_sessions"),
            F.sum(F.when(in_week, F.col("session_length").cast("double")))
            .alias("first_week_session_seconds"),
            F.max(day == 1).alias("active_on_day_one"),
            F.max(in_outcome).alias("active_in_outcome"),
        )
    )
    fee_day = F.datediff("transaction_date", "registration_date")
    fees = (
        ledger.where(F.col("role_type") == "creator")
        .join(people.select("user_id", "registration_date"), "user_id")
        .where(fee_day.between(0, FIRST_WEEK_LAST_DAY))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("first_week_fee_entries"))
    )
    observable = F.date_add("registration_date", OUTCOME_LAST_DAY) <= F.lit(as_of)
    if log_start is not None:
        observable &= F.col("registration_date") >= log_start
    joined = people.join(usage, "user_id", "left").join(fees, "user_id", "left")
    return joined.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        "registration_date",
        F.coalesce("instagram_tier", F.lit("unknown")).alias("instagram_tier"),
        F.coalesce("cities", F.lit("unknown")).alias("cities"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES
          if c != "active_on_day_one"],
        F.coalesce(F.col("active_on_day_one"), F.lit(False)).cast("double")
        .alias("active_on_day_one"),
        F.when(observable, ~F.coalesce(F.col("active_in_outcome"), F.lit(False)))
        .alias("churned"),
    )


def churn_scores(features: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Fit on observable creators and score every creator of ``features``.

    Output: the feature columns plus ``churned``, ``split`` (``train``,
    ``holdout`` or ``score`` when the outcome is not yet known),
    ``churn_probability`` and ``holdout_auc``. When the training rows lack one
    of the two outcomes no model can be fitted and the probability is null.
    """
    checkpoint_dir(features.sparkSession)
    data = features.withColumn(
        "split", M.holdout_split(F.col("churned"), "user_id")).checkpoint(eager=True)
    return M.score_binary(data, "churned", NUMERIC_FEATURES, CATEGORICAL_FEATURES,
                          "churn_probability", reg_param, max_iter)


def churn_prediction(members: DataFrame, activity: DataFrame, ledger: DataFrame,
                     as_of: dt.date | str, log_start: Column) -> DataFrame:
    """Churn probability of each live creator with a complete first week.

    Creators who registered before the event log starts are scored by what it recorded of
    their first week, which may be nothing; they have no part in the fit.
    """
    return churn_scores(churn_features(members, activity, ledger, as_of, log_start))
