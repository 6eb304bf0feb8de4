"""Predict a matured post's peak engagement rate from what is known early.

Rows are those of the post-engagement report (matured, deal-linked TikTok
posts per campaign flavour and author details); the target is the row's peak
engagement rate.
Features: the creator's gender label, age when posting and follower tier, the
campaign flavour, ``log1p`` of followers, and ``log1p`` of the post's likes,
comments, plays, shares and saves in its first days (the highest values seen in
snapshots of post age 0 to 3 days; zeros and ``has_early_snapshot = 0`` when
there is none). Early metrics are reduced to one row per post before the join.

Rates are heavy-tailed, so a Spark ML linear regression is fitted to
``log1p(rate)`` on posts whose id hashes into the training buckets (both flavour
rows of a post fall on the same side) and predictions are mapped back with
``expm1``. Each row carries the held-out RMSE and R-squared in that ``log1p``
scale, R-squared against predicting the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import dates as D
from cohortlens.functions import labels as L
from cohortlens.operators.asof import with_last_known
from cohortlens.plans import modeling as M
from cohortlens.plans.engagement import distinct_post_snapshots
from cohortlens.session import checkpoint_dir

EARLY_LAST_DAY = 3
METRICS = ("like_count", "comment_count", "play_count", "share_count", "save")
NUMERIC_FEATURES = ("age_when_posted", "log_followers", "has_early_snapshot",
                    *(f"log_early_{m}" for m in METRICS))
CATEGORICAL_FEATURES = ("gender", "tiktok_tier", "flavour")


def early_post_metrics(post_snapshots: DataFrame) -> DataFrame:
    """Per post, the highest metrics seen at post age 0 to ``EARLY_LAST_DAY`` days."""
    age = F.datediff(D.utc_date(F.col("created_at")), D.utc_date(F.col("date_posted")))
    return (distinct_post_snapshots(post_snapshots).where(age.between(0, EARLY_LAST_DAY))
            .groupBy("media_id").agg(*[F.max(m).alias(f"early_{m}") for m in METRICS]))


def with_early_followers(engagement: DataFrame, post_snapshots: DataFrame, account_snapshots: DataFrame,
                         users: DataFrame) -> DataFrame:
    """Replace ``followers`` and ``tiktok_tier`` by what was known when the early days ended.

    The report's own counts are peaks of the weeks that are to be predicted.
    """
    accounts = users.select(F.col("id").alias("user_id"), F.col("tiktok_user_insights_id").alias("account"))
    posts = post_snapshots.groupBy("media_id").agg(
        F.max("user_id").alias("user_id"),
        F.to_timestamp(F.date_add(D.utc_date(F.min("date_posted")), EARLY_LAST_DAY + 1)).alias("created_at"))
    history = account_snapshots.where("followers > 0").select(F.col("id").alias("account"), "created_at", "followers")
    known = with_last_known(posts.join(accounts, "user_id"), history, "account", "created_at", "followers")
    return engagement.drop("followers", "tiktok_tier").join(
        known.select("media_id", "followers", F.when(
            F.col("followers").isNotNull(), L.peak_follower_tier(F.col("followers"))).alias("tiktok_tier")),
        "media_id", "left")


def engagement_features(engagement: DataFrame, post_snapshots: DataFrame) -> DataFrame:
    """One row per engagement-report row with model features and the target rate."""
    early = early_post_metrics(post_snapshots)
    joined = engagement.join(early, "media_id", "left")
    return joined.select(
        "media_id", "user_id", F.col("flavour_id").cast("bigint").alias("flavour_id"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.coalesce("tiktok_tier", F.lit("unknown")).alias("tiktok_tier"),
        F.coalesce(F.col("flavour_id").cast("string"), F.lit("none")).alias("flavour"),
        F.coalesce(F.col("age_when_posted").cast("double"), F.lit(0.0)).alias("age_when_posted"),
        F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col("followers").cast("double"), F.lit(0.0))))
        .alias("log_followers"),
        F.col("early_like_count").isNotNull().cast("double").alias("has_early_snapshot"),
        *[F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(f"early_{m}").cast("double"),
                                                      F.lit(0.0)))).alias(f"log_early_{m}")
          for m in METRICS],
        F.col("post_engagement_rate").alias("engagement_rate"),
    )


def engagement_predictions(features: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit on training posts and predict ``predicted_engagement_rate`` for all rows."""
    spark = features.sparkSession
    checkpoint_dir(spark)
    data = features.withColumn(
        "split", M.holdout_split(F.col("engagement_rate"), "media_id")).checkpoint(eager=True)
    train = data.where(F.col("split") == "train")
    log_rate = F.log1p(F.greatest(F.lit(0.0), F.col("engagement_rate")))
    if train.isEmpty():
        return data.select("*", *[F.lit(None).cast("double").alias(c) for c in
                                  ("predicted_engagement_rate", "holdout_rmse", "holdout_r2")])
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES),
                      outputCols=[f"_{c}_index" for c in CATEGORICAL_FEATURES],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"_{c}_index" for c in CATEGORICAL_FEATURES],
                      outputCols=[f"_{c}_vec" for c in CATEGORICAL_FEATURES],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=list(NUMERIC_FEATURES)
                        + [f"_{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_log_rate",
                         predictionCol="_log_prediction", regParam=reg_param),
    ]).fit(train.withColumn("_log_rate", log_rate))
    scored = model.transform(data.withColumn("_log_rate", log_rate)).withColumn(
        "predicted_engagement_rate", F.greatest(F.lit(0.0), F.expm1("_log_prediction")))
    mean = train.agg(F.avg(log_rate)).first()[0]
    err = F.col("_log_prediction") - F.col("_log_rate")
    stats = scored.where(F.col("split") == "holdout").agg(
        F.avg(err * err).alias("mse"),
        F.avg((F.col("_log_rate") - F.lit(mean)) ** 2).alias("var"),
    ).first()
    rmse = None if stats["mse"] is None else float(stats["mse"]) ** 0.5
    r2 = None if not stats["var"] else 1.0 - float(stats["mse"]) / float(stats["var"])
    return scored.select(*data.columns, "predicted_engagement_rate",
                         F.lit(rmse).cast("double").alias("holdout_rmse"),
                         F.lit(r2).cast("double").alias("holdout_r2"))


def engagement_rate_model(engagement: DataFrame, post_snapshots: DataFrame, account_snapshots: DataFrame,
                          users: DataFrame) -> DataFrame:
    """Predicted peak engagement rate of every matured deal-linked post and flavour."""
    early = with_early_followers(engagement, post_snapshots, account_snapshots, users)
    return engagement_predictions(engagement_features(early, post_snapshots))
