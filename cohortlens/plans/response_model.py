"""Likelihood that a creator answers a brand's first move in a deal thread.

One row per deal thread of the first-response report. The label is whether a
creator answered; the reply delay is an outcome and never a feature. Features
are known when the brand moves:

* thread: the first move's event name, its UTC hour and weekday;
* creator: follower tier, role, the creator's country and metro bucket, account
  age in days at the first move, and creator fee entries in months before the
  move's month (a point-in-time history, so later payments cannot leak in).

Fee history is reduced to one row per creator and month on a dense spine over
the creator's fee months, and its running total is a window over those months
only; each thread then finds its month by an equi-join, so a creator with very
many threads adds no rows to the window and no thread meets more than one
history row.
The fit is a Spark ML logistic regression; threads are split into training and
held-out sets by a hash of the thread key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import parsing as X
from cohortlens.plans import modeling as M
from cohortlens.plans.responsiveness import ANSWERED
from cohortlens.session import checkpoint_dir

# Days after which a thread without an answer counts as unanswered.
REPLY_DAYS = 7
NUMERIC_FEATURES = ("account_age_days", "prior_fee_entries", "hour_sin", "hour_cos")
CATEGORICAL_FEATURES = ("first_event", "weekday", "instagram_tier", "role_type", "countries",
                        "cities")


def response_features(responses: DataFrame, segments: DataFrame, ledger: DataFrame,
                      log_end: Column | None = None) -> DataFrame:
    """One row per thread with a creator: features and the ``answered`` label.

    Where the first move names no creator, the report gives the brand in their place; such
    a thread's creator features are unknown. Threads begun in the last ``REPLY_DAYS`` days
    before ``log_end`` have no label, as an answer may still come.
    """
    answered = F.col("influencer_response_status") == ANSWERED
    if log_end is not None:
        answered = F.when(
            F.col("first_event_time") < log_end - F.make_dt_interval(F.lit(REPLY_DAYS)), answered)
    threads = responses.select(
        "event_prop_lwt_id",
        X.whole_id_of(F.col("creator_id")).alias("user_id"),
        "first_event", "first_event_time", "countries", "cities", answered.alias("answered"),
    ).where(F.col("user_id").isNotNull() & F.col("first_event_time").isNotNull())
    keyed = threads.withColumn("month", F.trunc(F.to_date("first_event_time"), "month"))
    monthly = (ledger.where(F.col("role_type") == "creator")
               .groupBy("user_id", F.trunc(F.col("transaction_date"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    # A dense month spine per creator over the months of their fee history, so a thread
    # in those months finds the entries of all earlier months by an equi-join on
    # (creator, month); a thread after the history sees every entry, one before it none.
    span = monthly.groupBy("user_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last"),
        F.sum("n").alias("total"))
    spine = span.select("user_id", F.explode(F.sequence(
        "first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    running = Window.partitionBy("user_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1)
    history = spine.join(monthly, ["user_id", "month"], "left").select(
        "user_id", "month", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("_before"))
    threads = (
        keyed.join(history, ["user_id", "month"], "left")
        .join(span.select("user_id", "last", "total"), "user_id", "left")
        .withColumn("prior_fee_entries", F.coalesce(
            "_before", F.when(F.col("month") > F.col("last"), F.col("total")), F.lit(0)))
    )
    seg = segments.select("user_id", "instagram_tier", "role_type",
                          F.col("registration_date"))
    is_creator = F.coalesce(F.col("role_type") != "brand", F.lit(True))

    def known(name: str) -> Column:
        return F.coalesce(F.when(is_creator, F.col(name)), F.lit("unknown")).alias(name)

    hour = F.hour("first_event_time").cast("double") * F.lit(2.0 * math.pi / 24.0)
    return (
        threads.join(seg, "user_id", "left")
        .select(
            "event_prop_lwt_id", F.col("user_id").cast("bigint").alias("user_id"),
            F.coalesce("first_event", F.lit("unknown")).alias("first_event"),
            F.date_format("first_event_time", "E").alias("weekday"),
            *[known(name) for name in ("instagram_tier", "role_type", "countries", "cities")],
            F.greatest(F.lit(0), F.coalesce(F.when(is_creator, F.datediff(
                F.to_date("first_event_time"), "registration_date")), F.lit(0)))
            .cast("double").alias("account_age_days"),
            F.coalesce("prior_fee_entries", F.lit(0)).cast("double").alias("prior_fee_entries"),
            F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
            "answered",
        )
    )


def response_scores(features: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit on the training threads and score all threads with ``response_probability``."""
    checkpoint_dir(features.sparkSession)
    data = features.withColumn(
        "split", M.holdout_split(F.col("answered"), "event_prop_lwt_id")).checkpoint(eager=True)
    return M.score_binary(data, "answered", NUMERIC_FEATURES, CATEGORICAL_FEATURES,
                          "response_probability", reg_param)


def response_likelihood_model(responses: DataFrame, segments: DataFrame, ledger: DataFrame,
                              log_end: Column | None = None) -> DataFrame:
    """Answer probability of every deal thread with a creator."""
    return response_scores(response_features(responses, segments, ledger, log_end))
