"""Forecast of each paying user's 26-week cumulative fees from their first four weeks.

Two forecasts come side by side:

* ``forecast_development``: the actuarial chain-ladder estimate. For every side
  (brand or creator) the development factor is total week-25 cumulative fees
  over total week-3 cumulative fees of the users whose 26 weeks are complete;
  a user's forecast is their week-3 fees times the factor. It is one grouped
  aggregate, exact and cheap at any scale.
* ``forecast_model``: a Spark ML linear regression of ``log1p`` of the 26-week
  fees on ``log1p`` of each of the first four weekly fees and of the payment
  days, plus side and follower tier. Back-transformed with Duan's smearing
  factor (mean of the exponentiated training residuals) so the forecast
  estimates the mean, not the median.

Users are split into training and held-out sets by a hash of their id and side;
each row carries both forecasts' held-out mean absolute error.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_dir

# Weeks are numbered from 0: four early weeks are 0-3, and 26 weeks end with week 25.
EARLY_LAST_WEEK = 3
HORIZON_LAST_WEEK = 25
HOLDOUT_BUCKETS = 5
EARLY_WEEKS = tuple(f"week_{w}_fees" for w in range(EARLY_LAST_WEEK + 1))


def ltv_forecast_features(weekly: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per user and side with four complete weeks: early fees and, if known, the target.

    ``weekly`` is the per-user weekly LTV table; ``segments`` gives each user's
    ``instagram_tier``.
    """
    week = F.col("week_number")
    per_user = (
        weekly.where(week.isin(*range(EARLY_LAST_WEEK + 1), HORIZON_LAST_WEEK))
        .groupBy("user_id", "role_type", "first_transaction_date")
        .agg(
            *[F.max(F.when(week == w, F.col("weekly_revenue").cast("double"))).alias(name)
              for w, name in enumerate(EARLY_WEEKS)],
            F.max(F.when(week == EARLY_LAST_WEEK, F.col("cumulative_ltv").cast("double")))
            .alias("early_fees"),
            F.max(F.when(week == EARLY_LAST_WEEK, F.col("cumulative_payment_days")).cast("double"))
            .alias("early_payment_days"),
            F.max(F.when(week == HORIZON_LAST_WEEK, F.col("cumulative_ltv").cast("double")))
            .alias("fees_26_weeks"),
        )
        .where(F.col("early_fees").isNotNull())
    )
    tiers = segments.select("user_id", "instagram_tier")
    return per_user.join(tiers, "user_id", "left").select(
        F.col("user_id").cast("bigint").alias("user_id"), "role_type", "first_transaction_date",
        F.coalesce("instagram_tier", F.lit("unknown")).alias("instagram_tier"),
        *EARLY_WEEKS, "early_fees", "early_payment_days", "fees_26_weeks",
    )


def _split(target: F.Column) -> F.Column:
    holdout = F.pmod(F.xxhash64("user_id", "role_type"), F.lit(HOLDOUT_BUCKETS)) == 0
    return (F.when(target.isNull(), F.lit("score"))
            .when(holdout, F.lit("holdout")).otherwise(F.lit("train")))


def ltv_forecasts(features: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Both forecasts for every row of ``features``, with held-out errors."""
    spark = features.sparkSession
    checkpoint_dir(spark)
    data = features.withColumn("split", _split(F.col("fees_26_weeks"))).checkpoint(eager=True)
    train = data.where(F.col("split") == "train")
    factors = train.groupBy("role_type").agg(
        F.try_divide(F.sum("fees_26_weeks"), F.sum("early_fees")).alias("development_factor"))
    developed = data.join(factors, "role_type", "left").withColumn(
        "forecast_development", F.col("early_fees") * F.col("development_factor"))
    logged = [F.log1p(F.col(c)).alias(f"log_{c}") for c in (*EARLY_WEEKS, "early_payment_days")]
    inputs = developed.select("*", *logged,
                              F.log1p(F.col("fees_26_weeks")).alias("label"))
    numeric = [f"log_{c}" for c in (*EARLY_WEEKS, "early_payment_days")]
    training = inputs.where(F.col("split") == "train")
    if training.isEmpty():
        scored = inputs.withColumn("forecast_model", F.lit(None).cast("double"))
    else:
        model = Pipeline(stages=[
            StringIndexer(inputCols=["role_type", "instagram_tier"],
                          outputCols=["role_index", "tier_index"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["role_index", "tier_index"],
                          outputCols=["role_vec", "tier_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["role_vec", "tier_vec"], outputCol="features"),
            LinearRegression(regParam=reg_param, predictionCol="_log_forecast"),
        ]).fit(training)
        predicted = model.transform(inputs)
        smear = (predicted.where(F.col("split") == "train")
                 .agg(F.avg(F.exp(F.col("label") - F.col("_log_forecast")))).first()[0])
        scored = predicted.withColumn(
            "forecast_model",
            F.greatest(F.lit(0.0), F.exp("_log_forecast") * F.lit(smear) - F.lit(1.0)))
    errors = scored.where(F.col("split") == "holdout").agg(
        F.avg(F.abs(F.col("forecast_development") - F.col("fees_26_weeks"))).alias("d"),
        F.avg(F.abs(F.col("forecast_model") - F.col("fees_26_weeks"))).alias("m"),
    ).first()
    return scored.select(
        *data.columns, "development_factor", "forecast_development", "forecast_model",
        F.lit(errors["d"]).cast("double").alias("holdout_mae_development"),
        F.lit(errors["m"]).cast("double").alias("holdout_mae_model"),
    )


def ltv_forecast(weekly: DataFrame, segments: DataFrame) -> DataFrame:
    """26-week fee forecast of every paying user with four complete weeks."""
    return ltv_forecasts(ltv_forecast_features(weekly, segments))
