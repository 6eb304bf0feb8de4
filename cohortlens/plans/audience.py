"""How many users come, stay, return and pay, as the dashboards show them over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.operators import activity as A

#: Users that a sketch keeps: the estimates of an overlap err by about 0.55 % of both weeks' users.
SKETCH_LOG2 = 15


def _active_weeks(app_events: DataFrame, as_of) -> DataFrame:
    days = A.activity_user_dates(app_events).where(F.col("activity_date") <= D.date_lit(as_of))
    return days.select("user_id", D.week_start_sunday(F.col("activity_date")).alias("week_start"))


def weekly_growth_accounting(app_events: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per complete week: active users by where they come from, and users lost since the week before.

    A user's weeks are compared with their own last one; everything after that runs over one row
    per week.
    """
    weeks = _active_weeks(app_events, as_of).distinct().where(
        F.date_add("week_start", 6) <= D.date_lit(as_of))
    last = F.lag("week_start").over(Window.partitionBy("user_id").orderBy("week_start"))
    kinds = weeks.withColumn("gap", F.datediff("week_start", last)).groupBy("week_start").agg(
        F.count("*").alias("active_users"), F.count_if(F.col("gap").isNull()).alias("new_users"),
        F.count_if(F.col("gap") == 7).alias("retained_users"), F.count_if(F.col("gap") > 7).alias("returned_users"))
    ends = D.week_start_sunday(F.date_sub(D.date_lit(as_of), 6))
    spine = kinds.agg(F.min("week_start").alias("first")).where("first is not null").select(
        F.explode(F.sequence("first", ends, F.expr("interval 7 days"))).alias("week_start"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    filled = spine.join(kinds, "week_start", "left").select("week_start", *map(zero, kinds.columns[1:]))
    before = F.lag("active_users", 1, 0).over(Window.orderBy("week_start"))
    return filled.withColumn("lost_users", before - F.col("retained_users")).withColumn(
        "growth_ratio", F.try_divide((F.col("new_users") + F.col("returned_users")).cast("double"), "lost_users"))


def approx_audience_overlap(app_events: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Estimated users that each two weeks share, and that were active in either.

    Each week's users become one theta sketch of bounded size; unlike other sketches these can be
    intersected. Pairs are formed of sketches, one per week, never of users.
    """
    sketches = _active_weeks(app_events, as_of).groupBy("week_start").agg(
        F.theta_sketch_agg("user_id", SKETCH_LOG2).alias("users"))
    one = sketches.select(F.col("week_start").alias("week_a"), F.col("users").alias("a"))
    two = sketches.select(F.col("week_start").alias("week_b"), F.col("users").alias("b"))
    pairs = one.join(two, F.col("week_a") < F.col("week_b")).select(
        "week_a", "week_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_LOG2)).alias("either"))
    return pairs.select("week_a", "week_b", F.least("shared", "either").alias("shared_users"),
                        F.col("either").alias("either_users"))


def payment_conversion_curve(segments: DataFrame, ledger: DataFrame, payments: DataFrame,
                             as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Share of users with a first fee by each day since registration (Kaplan-Meier).

    Users without a fee count for as long as they were observed, so young accounts don't pull the
    share down. Users are counted by how long they were watched; the curve runs over these counts.
    """
    as_of_d = D.date_lit(as_of)
    log_start = payments.select(D.utc_date(F.min("created_at"))).scalar()
    members = segments.where(F.col("is_live") & F.col("role_type").isNotNull()).where(
        (F.col("registration_date") >= log_start) & (F.col("registration_date") <= as_of_d)).select(
        "user_id", "role_type", "registration_date")
    firsts = ledger.where(F.col("transaction_date") <= as_of_d).join(members, ["user_id", "role_type"]).where(
        F.col("transaction_date") >= F.col("registration_date")).groupBy("user_id", "role_type").agg(
        F.min("transaction_date").alias("first_fee"))
    watched = members.join(firsts, ["user_id", "role_type"], "left").groupBy("role_type", F.datediff(
        F.coalesce("first_fee", as_of_d), "registration_date").alias("days_since_registered")).agg(
        F.count("*").alias("leaving"), F.count("first_fee").alias("converted"))
    spine = watched.groupBy("role_type").agg(F.max("days_since_registered").alias("last")).select(
        "role_type", F.explode(F.sequence(F.lit(0), "last")).alias("days_since_registered"))
    by_day = Window.partitionBy("role_type").orderBy("days_since_registered")
    later = Window.partitionBy("role_type").orderBy(F.desc("days_since_registered"))
    curve = spine.join(watched, ["role_type", "days_since_registered"], "left").select(
        "role_type", "days_since_registered", F.sum(F.coalesce("leaving", F.lit(0))).over(later).alias("at_risk"),
        F.coalesce("converted", F.lit(0)).alias("converted"))
    stay = F.product(1 - F.col("converted") / F.col("at_risk")).over(by_day)
    return curve.withColumn("converted_share", 1 - stay)


def brand_retention(ledger: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Weekly return rate of brands by the week of their first fee.

    A brand's weeks count from its own first fee and only when they are over. Brands are grouped by
    cohort and number of complete weeks before weeks are listed, so rows grow with cohorts.
    """
    entries = ledger.where((F.col("role_type") == "brand") & (F.col("transaction_date") <= D.date_lit(as_of)))
    days = entries.select("user_id", "transaction_date").distinct()
    brands = days.groupBy("user_id").agg(F.min("transaction_date").alias("first")).select(
        "user_id", "first", D.week_start_sunday(F.col("first")).alias("first_fee_week"),
        F.floor(F.datediff(D.date_lit(as_of), "first") / 7).cast("int").alias("weeks")).where("weeks > 0")
    eligible = brands.groupBy("first_fee_week", "weeks").agg(F.count("*").alias("n")).select(
        "first_fee_week", "n", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week_number")).groupBy(
        "first_fee_week", "week_number").agg(F.sum("n").alias("eligible_brands"))
    week = F.floor(F.datediff("transaction_date", "first") / 7).cast("int")
    returning = days.join(brands, "user_id").withColumn("week_number", week).where(
        "week_number < weeks").groupBy("first_fee_week", "week_number").agg(
        F.count_distinct("user_id").alias("returning_brands"))
    joined = eligible.join(returning, ["first_fee_week", "week_number"], "left").withColumn(
        "returning_brands", F.coalesce("returning_brands", F.lit(0)))
    return joined.withColumn("return_rate", F.col("returning_brands") / F.col("eligible_brands"))


def sessions_since_install(creators: DataFrame, activity: DataFrame, app_installs: DataFrame, log_start,
                           as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Sessions per user by date of the first install and days since.

    ``creators`` has the ``user_id`` of the population, ``activity`` its user-days. Days before the event log
    begins (``log_start``) are left out.
    """
    as_of_d = D.date_lit(as_of)
    installs = app_installs.groupBy("user_id").agg(
        D.utc_date(F.min("installed_at")).alias("install_date")).join(creators, "user_id", "left_semi").where(
        F.col("install_date") <= as_of_d)
    days = installs.groupBy("install_date").agg(F.count("*").alias("installed_users")).select(
        "install_date", "installed_users", F.explode(F.sequence(
            F.lit(0), F.datediff(as_of_d, "install_date"))).alias("days_since_install")).where(
        F.date_add("install_date", F.col("days_since_install")) >= log_start)
    seen = activity.where(F.col("activity_date") <= as_of_d).join(installs, "user_id").groupBy(
        "install_date", F.datediff("activity_date", "install_date").alias("days_since_install")).agg(
        F.count("*").alias("active_users"), F.sum("sessions").alias("sessions"))
    return days.join(seen, ["install_date", "days_since_install"], "left").select(
        "install_date", "days_since_install", "installed_users",
        F.coalesce("active_users", F.lit(0)).alias("active_users"), F.coalesce("sessions", F.lit(0)).alias("sessions"),
        (F.coalesce("sessions", F.lit(0)) / F.col("installed_users")).alias("sessions_per_installed_user"))
