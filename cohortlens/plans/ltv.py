"""Weekly lifetime value (fees) per first-payment cohort, and reports on the fee ledger.

A user's clock starts at their first fee entry. Week ``w`` covers
``[first + 7w, first + 7w + 7)`` and exists once it is complete on ``as_of``;
weeks 0..52 are reported. Instead of a range join of every payment against 53
week intervals, entries are bucketed into their week by ``datediff`` and gap
weeks are filled from the paying weeks themselves. Entries are first reduced to one row per
user, side and day, so a payer holding a large share of the ledger contributes
at most one row per day to every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.operators import ledger as LG
from cohortlens.operators import profiles as PR
from cohortlens.operators.quantiles import add_quantiles
from cohortlens.session import stored

MONEY = "decimal(38,2)"
USER_KEYS = ("user_id", "role_type")


def user_weekly_ltv(ledger: DataFrame, as_of=P.DEFAULT_AS_OF, max_week: int = 52) -> DataFrame:
    """Per paying user, side and complete week: weekly and cumulative fees and payment days.

    ``cumulative_payment_days`` counts distinct entry dates from the first entry
    through the end of week ``w``. Empty weeks have zero revenue.

    The entries are read once and shuffled once, by user and side: the first
    date is a window minimum, weeks with entries are grouped, their running
    totals are a window over at most ``max_week + 1`` rows, and each such week is
    repeated through the week before the user's next paying week (or the last
    complete one), so gap weeks carry the running totals without a week spine.
    """
    as_of_d = D.date_lit(as_of)
    daily = ledger.groupBy(*USER_KEYS, "transaction_date").agg(F.sum("revenue").alias("rev"))
    user = Window.partitionBy(*USER_KEYS)
    dated = daily.withColumn("first_transaction_date", F.min("transaction_date").over(user))
    week_of = (F.datediff(F.col("transaction_date"), F.col("first_transaction_date")) / 7).cast("int")
    age = F.datediff(as_of_d, F.col("first_transaction_date"))
    last_week = F.least(F.lit(max_week), ((age - 7) / 7).cast("int"))
    weekly = (
        dated.where(age >= 7)
        .withColumn("week_number", week_of)
        .where(F.col("week_number") <= last_week)
        .groupBy(*USER_KEYS, "first_transaction_date", "week_number")
        .agg(F.sum("rev").alias("weekly_revenue"), F.count(F.lit(1)).alias("payment_days"))
    )
    by_week = Window.partitionBy(*USER_KEYS).orderBy("week_number")
    running = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = weekly.select(
        "*",
        F.sum("weekly_revenue").over(running).alias("_cum_rev"),
        F.sum("payment_days").over(running).alias("_cum_days"),
        F.coalesce(F.lead("week_number").over(by_week) - 1, last_week).alias("_through"),
    )
    filled = totals.select(
        "*", F.explode(F.sequence(F.col("week_number"), F.col("_through"))).alias("_w"))
    real = F.col("_w") == F.col("week_number")
    return filled.select(
        "user_id",
        "role_type",
        "first_transaction_date",
        F.col("_w").cast("int").alias("week_number"),
        F.date_add(F.col("first_transaction_date"), F.col("_w") * 7).alias("period_start"),
        F.date_add(F.col("first_transaction_date"), F.col("_w") * 7 + 7).alias("period_end"),
        F.when(real, F.col("weekly_revenue")).otherwise(F.lit(0)).cast(MONEY)
        .alias("weekly_revenue"),
        F.col("_cum_rev").cast(MONEY).alias("cumulative_ltv"),
        F.col("_cum_days").cast("bigint").alias("cumulative_payment_days"),
    )


def cohort_ltv(weekly: DataFrame, segments: DataFrame) -> DataFrame:
    """Cumulative fees and repeat rate per cohort, role, tier, metro bucket and week.

    The cohort label is the Sunday on or before the first entry. Members
    complete a week on different days, so the newest week's total can fall.
    """
    members = PR.live_members(segments, (1, 2, 3)).select(
        "user_id", "role_type", "instagram_tier", "cities")
    rows = weekly.join(members, list(USER_KEYS))
    cohort_week = D.week_start_sunday(F.col("first_transaction_date"))
    grouped = rows.groupBy(
        "role_type", "instagram_tier", "cities",
        cohort_week.alias("first_transaction_week"), "week_number",
    ).agg(
        F.count(F.lit(1)).alias("eligible_users"),
        F.count_if(F.col("cumulative_payment_days") > 1).alias("users_with_second_transaction"),
        F.sum("cumulative_ltv").cast(MONEY).alias("total_cumulative_ltv"),
        F.sum("weekly_revenue").cast(MONEY).alias("cohort_weekly_revenue"),
    )
    per_user = F.col("total_cumulative_ltv").cast("double") / F.col("eligible_users")
    return grouped.select(
        "role_type", "instagram_tier", "cities", "first_transaction_week",
        F.col("week_number").cast("int"),
        F.date_add(F.col("first_transaction_week"), F.col("week_number") * 7)
        .alias("transaction_week"),
        F.col("eligible_users").cast("bigint"),
        F.col("users_with_second_transaction").cast("bigint"),
        "total_cumulative_ltv",
        per_user.alias("average_cumulative_ltv"),
        per_user.alias("ltv_per_user"),
        (F.col("users_with_second_transaction").cast("double") / F.col("eligible_users"))
        .alias("second_transaction_rate"),
        "cohort_weekly_revenue",
    )


def order_cohort_report(df: DataFrame) -> DataFrame:
    """Newest cohort first, then role, tier, metro bucket and week ascending."""
    return df.orderBy(F.desc("first_transaction_week"), "role_type", "instagram_tier", "cities",
                      "week_number")


def ltv_curve(cohorts: DataFrame) -> DataFrame:
    """Average cumulative fees per user by role and week, pooled over cohorts."""
    agg = cohorts.groupBy("role_type", "week_number").agg(
        F.sum("eligible_users").alias("eligible_users"),
        F.sum("total_cumulative_ltv").cast(MONEY).alias("total_cumulative_ltv"),
        F.sum("users_with_second_transaction").alias("repeaters"),
    )
    return agg.select(
        "role_type", "week_number", F.col("eligible_users").cast("bigint"), "total_cumulative_ltv",
        F.try_divide(F.col("total_cumulative_ltv").cast("double"), F.col("eligible_users"))
        .alias("ltv_per_user"),
        F.try_divide(F.col("repeaters").cast("double"), F.col("eligible_users"))
        .alias("second_transaction_rate"),
    )


def conversion_and_transactions(segments: DataFrame, ledger: DataFrame,
                                as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per registration date and role: registered, converted, share and fee entries."""
    as_of_d = D.date_lit(as_of)
    members = segments.where(
        F.col("role_type").isNotNull() & F.col("is_live")
        & (F.col("registration_date") <= as_of_d)
    ).select("user_id", "role_type", "registration_date")
    daily = ledger.groupBy("user_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    per_user = (
        daily.join(members.select("user_id", "registration_date"), "user_id")
        .where(F.col("transaction_date").between(F.col("registration_date"), as_of_d))
        .groupBy("user_id").agg(F.sum("n").alias("entries"))
    )
    grouped = members.join(per_user, "user_id", "left").groupBy(
        "registration_date", "role_type").agg(
        F.count(F.lit(1)).alias("registered_users"),
        F.count_if(F.col("entries") > 0).alias("converted_users"),
        F.sum(F.coalesce(F.col("entries"), F.lit(0))).alias("transactions"),
    )
    return grouped.select(
        "registration_date", "role_type",
        F.col("registered_users").cast("bigint"),
        F.col("converted_users").cast("bigint"),
        (F.col("converted_users").cast("double") / F.col("registered_users"))
        .alias("conversion_rate"),
        F.col("transactions").cast("bigint"),
    )


def time_to_first_payment(segments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Days from registration to the first fee entry, per registration month and side."""
    firsts = ledger.groupBy(*USER_KEYS).agg(F.min("transaction_date").alias("first_date"))
    members = segments.where(F.col("is_live") & F.col("role_type").isNotNull()).select(
        "user_id", "role_type", "registration_date")
    days = stored(members.join(firsts, list(USER_KEYS)).select(
        D.month_start(F.col("registration_date")).alias("registration_month"), "role_type",
        F.datediff(F.col("first_date"), F.col("registration_date")).alias("days")), "days-to-payment")
    keys = ("registration_month", "role_type")
    per_month = days.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("payers"),
        F.avg("days").alias("mean_days"),
        F.count_if(F.col("days").between(0, 30)).cast("bigint").alias("within_30_days"),
    )
    return add_quantiles(per_month, days, keys, "days", {"median_days": "0.5"}).select(
        *keys, "payers", "mean_days", "median_days", "within_30_days")


def ledger_report(payments: DataFrame, users: DataFrame) -> DataFrame:
    """The fee ledger with its published columns."""
    return LG.ledger_entries(payments, users)
