"""Daily cohort retention of creators and the reports built on it.

A cohort is (registration date, follower tier, metro bucket) of live creators.
Instead of expanding every user into one row per day since registration, the
plan counts each cohort once and expands cohorts into their days; activity is
placed on its day by ``datediff``. Dense rows then grow with the number of
cohorts, not with users times account age, and the only user-grained join is
between user-days of activity and the one-row-per-user segment table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import parsing as X
from cohortlens.operators import activity as A
from cohortlens.operators import profiles as PR

COHORT_KEYS = ("registration_date", "instagram_tier", "cities")
REPORT_KEYS = ("registration_date", "days_since_registered", "eligible_instagram_tier",
               "eligible_cities")


def cohort_day_spine(members: DataFrame, as_of) -> DataFrame:
    """One row per cohort and day 0..(as_of - registration) with the cohort size.

    Cohorts registered after ``as_of`` give no rows (the range would be empty).
    """
    as_of_d = D.date_lit(as_of)
    cohorts = (
        members.where(F.col("registration_date") <= as_of_d)
        .groupBy(*COHORT_KEYS)
        .agg(F.count(F.lit(1)).alias("eligible_users"))
    )
    span = F.datediff(as_of_d, F.col("registration_date"))
    return cohorts.select(
        *COHORT_KEYS, "eligible_users",
        F.explode(F.sequence(F.lit(0), span)).alias("days_since_registered"),
    )


def retained_by_day(members: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """Active users, sessions and session time per cohort and day since registration.

    A user counts on day n only with activity on exactly registration + n;
    activity before registration or after ``as_of`` never counts.
    """
    as_of_d = D.date_lit(as_of)
    placed = (
        activity.join(A.dealt_by_user(members.select("user_id", *COHORT_KEYS)), "user_id")
        .withColumn("days_since_registered",
                    F.datediff(F.col("activity_date"), F.col("registration_date")))
        .where((F.col("days_since_registered") >= 0) & (F.col("activity_date") <= as_of_d))
    )
    if "malformed" in placed.columns:
        placed = A.fail_on_malformed(placed)
    return placed.groupBy(*COHORT_KEYS, "days_since_registered").agg(
        F.count(F.lit(1)).alias("retained_users"),
        F.sum("sessions").alias("sessions"),
        F.sum(F.coalesce(F.col("session_length"), F.lit(0).cast(X.DECIMAL))).alias("time"),
    )


def cohort_retention(members: DataFrame, activity: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Daily retention per cohort, with zero rows for quiet days.

    ``members`` are segment rows of the population (one per user) and
    ``activity`` user-day activity (``user_id, activity_date, sessions,
    session_length`` and optionally ``malformed``); user-days of non-members
    are ignored.
    """
    spine = cohort_day_spine(members, as_of)
    retained = retained_by_day(members, activity, as_of)
    joined = spine.join(retained, [*COHORT_KEYS, "days_since_registered"], "left")
    return joined.select(
        "registration_date",
        F.col("days_since_registered").cast("int").alias("days_since_registered"),
        F.col("instagram_tier").alias("eligible_instagram_tier"),
        F.col("cities").alias("eligible_cities"),
        F.coalesce(F.col("retained_users"), F.lit(0)).cast("bigint").alias("retained_users"),
        F.col("eligible_users").cast("bigint").alias("eligible_users"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint")
        .alias("sessions_number_of_retained_users"),
        F.coalesce(F.col("time"), F.lit(0)).cast(X.DECIMAL).alias("daily_time_of_retained_users"),
    )


def creator_population(users: DataFrame, profile_insights: DataFrame, user_locations: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Segment rows of live creators (roles 1 and 3), the retention population."""
    segments = PR.user_segments(users, profile_insights, user_locations, locations)
    return PR.live_members(segments, P.CREATOR_ROLES)


def retention_report(users, profile_insights, user_locations, locations, app_events,
                     as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """The cohort retention report from the raw tables."""
    members = creator_population(users, profile_insights, user_locations, locations)
    # The semi-join moves below the shuffle of events, so that events of other users are
    # dropped early. The malformed-length check runs on the user-days that the report uses.
    activity = A.activity_user_days(app_events).join(
        A.dealt_by_user(live_creator_ids(users)), "user_id", "left_semi")
    return cohort_retention(members, activity, as_of)


def first_deal_flavours(app_events: DataFrame, deals: DataFrame, campaign_flavours: DataFrame) -> DataFrame:
    """``user_id, flavour_id``: the distinct flavours of the campaign of each creator's first deal.

    Deal events tie creators to deals; the earliest created live deal counts, ties by id.
    """
    links = A.filter_events(app_events, P.DEAL_EVENTS).select(
        X.whole_id_of(F.coalesce(X.to_decimal(F.col("event_prop_creator_id")), X.to_decimal(F.col("user_id"))))
        .alias("user_id"), X.to_whole_id(F.col("event_prop_lwt_id")).alias("deal_id")).dropna().distinct()
    live = deals.where(F.col("deleted_at").isNull()).select(
        F.col("id").alias("deal_id"), F.struct("created_at", "id", "parent_job_id").alias("deal"))
    first = links.join(live, "deal_id").groupBy("user_id").agg(F.min("deal").alias("deal"))
    return first.select("user_id", F.col("deal.parent_job_id").alias("campaign_id")).join(
        campaign_flavours.distinct(), "campaign_id").select("user_id", "flavour_id")


def cohort_retention_by_flavour(users: DataFrame, app_events: DataFrame, flavours: DataFrame,
                                as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Daily retention of creators per registration date and flavour of their first deal.

    A creator counts under each of their ``flavours``, or under null without one.
    """
    as_of_d, keys = D.date_lit(as_of), ["registration_date", "flavour"]
    # Flavours are wrapped, so that "none" is a value that joins and groups like any other.
    members = users.join(live_creator_ids(users).withColumnRenamed("user_id", "id"), "id", "left_semi").select(
        F.col("id").alias("user_id"), D.utc_date(F.col("created_at")).alias("registration_date")).where(
        F.col("registration_date") <= as_of_d).join(flavours, "user_id", "left").select(
        "user_id", "registration_date", F.struct("flavour_id").alias("flavour"))
    spine = members.groupBy(*keys).agg(F.count("*").alias("eligible_users")).withColumn(
        "days_since_registered", F.explode(F.sequence(F.lit(0), F.datediff(as_of_d, "registration_date"))))
    active = A.activity_user_days(app_events).where(F.col("activity_date") <= as_of_d).join(
        A.dealt_by_user(members), "user_id").groupBy(*keys, F.datediff("activity_date", "registration_date").alias(
            "days_since_registered")).agg(F.count("*").alias("retained_users"))
    joined = spine.join(active, [*keys, "days_since_registered"], "left")
    retained = F.coalesce("retained_users", F.lit(0))
    return joined.select("registration_date", "flavour.flavour_id", "days_since_registered", "eligible_users",
                         retained.alias("retained_users"), (retained / F.col("eligible_users")).alias("retention_rate"))


def live_creator_ids(users: DataFrame) -> DataFrame:
    """``user_id`` of the retention population, from the user table alone."""
    return users.where(
        F.col("role_id").isin(*P.CREATOR_ROLES)
        & F.col("deleted_at").isNull()
        & ~F.coalesce(F.col("is_test"), F.lit(False))
    ).select(F.col("id").alias("user_id"))


def user_daily_activity(users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Per live creator and UTC day: activity events, sessions and session length.

    Fails the run on a session length that is not decimal text.
    """
    activity = A.population_activity(A.activity_user_days(app_events), live_creator_ids(users))
    return activity.select(
        "user_id", "activity_date", F.col("events").cast("bigint"),
        F.col("sessions").cast("bigint"), F.col("session_length").cast(X.DECIMAL))


def pooled_retention(retention: DataFrame) -> DataFrame:
    """The counts of a retention report summed over its cohorts, one row per day since registration.

    Takes the place of the report where cohorts are pooled anyway.
    """
    return retention.groupBy("days_since_registered").agg(*[
        F.sum(c).alias(c) for c in ("retained_users", "eligible_users", "sessions_number_of_retained_users")])


def retention_curve(retention: DataFrame) -> DataFrame:
    """Retention rate per day since registration, pooled over cohorts (sums, not means)."""
    agg = retention.groupBy("days_since_registered").agg(
        F.sum("retained_users").alias("retained_users"),
        F.sum("eligible_users").alias("eligible_users"),
    )
    return agg.select(
        "days_since_registered",
        F.col("retained_users").cast("bigint"),
        F.col("eligible_users").cast("bigint"),
        F.try_divide(F.col("retained_users").cast("double"), F.col("eligible_users"))
        .alias("retention_rate"),
    )


def sessions_by_install_age(retention: DataFrame) -> DataFrame:
    """Sessions per eligible and per retained creator by day since registration."""
    agg = retention.groupBy("days_since_registered").agg(
        F.sum("sessions_number_of_retained_users").alias("sessions"),
        F.sum("eligible_users").alias("eligible_users"),
        F.sum("retained_users").alias("retained_users"),
    )
    return agg.select(
        "days_since_registered",
        F.col("sessions").cast("bigint"),
        F.col("eligible_users").cast("bigint"),
        F.col("retained_users").cast("bigint"),
        F.try_divide(F.col("sessions").cast("double"), F.col("eligible_users"))
        .alias("sessions_per_eligible_user"),
        F.try_divide(F.col("sessions").cast("double"), F.col("retained_users"))
        .alias("sessions_per_retained_user"),
    )


def ad_user_days(app_events: DataFrame, ad_names: Sequence[str] = P.AD_EVENTS) -> DataFrame:
    """Ad events per numeric user id and UTC date."""
    return A.activity_user_days(app_events, names=ad_names).select(
        "user_id", "activity_date", F.col("events").alias("ad_events"))


def ads_per_eligible_user(members: DataFrame, app_events: DataFrame, as_of=P.DEFAULT_AS_OF,
                          ad_names: Sequence[str] = P.AD_EVENTS, ads: DataFrame | None = None) -> DataFrame:
    """Ad events per eligible creator, per cohort and day since registration.

    ``ads`` may give the ``ad_user_days`` of the events if they are at hand.
    """
    if ads is None:
        ads = ad_user_days(app_events, ad_names)
    as_of_d = D.date_lit(as_of)
    placed = (
        ads.join(A.dealt_by_user(members.select("user_id", *COHORT_KEYS)), "user_id")
        .withColumn("days_since_registered",
                    F.datediff(F.col("activity_date"), F.col("registration_date")))
        .where((F.col("days_since_registered") >= 0) & (F.col("activity_date") <= as_of_d))
        .groupBy(*COHORT_KEYS, "days_since_registered")
        .agg(F.sum("ad_events").alias("ad_events"))
    )
    spine = cohort_day_spine(members, as_of)
    joined = spine.join(placed, [*COHORT_KEYS, "days_since_registered"], "left")
    ad_events = F.coalesce(F.col("ad_events"), F.lit(0)).cast("bigint")
    return joined.select(
        "registration_date",
        F.col("days_since_registered").cast("int").alias("days_since_registered"),
        F.col("instagram_tier").alias("eligible_instagram_tier"),
        F.col("cities").alias("eligible_cities"),
        F.col("eligible_users").cast("bigint").alias("eligible_users"),
        ad_events.alias("ad_events"),
        (ad_events.cast("double") / F.col("eligible_users")).alias("ads_per_eligible_user"),
    )


def retention_curve_fit(retention: DataFrame, horizon_days: int = 365,
                        log_start: Column | None = None) -> DataFrame:
    """Power-law decay ``rate(d) = a * d ** -b`` fitted per follower tier, projected ahead.

    Retention is pooled over the cohorts of each tier per day since registration
    (retained over eligible users). The fit is a least-squares line through
    ``(ln d, ln rate)`` for days ``d >= 1`` with some retention, each day
    weighted by its eligible users, so days seen by many cohorts count more.
    Days with zero retention cannot enter a log fit and are left out of it (they
    still show as observed zeros). The fit is five sums per tier, so it is one
    partial aggregation with no data beyond the tier's sums reaching a task.
    A cohort's days before ``log_start``, the first date of the event log, were not
    observed and count neither as retained nor as eligible.

    Output: one row per tier and day, from 1 to ``horizon_days`` after the last observed one, with
    ``instagram_tier, days_since_registered, eligible_users, observed_rate``
    (null where no cohort is old enough), ``fitted_rate``, and the tier's
    ``scale`` (a), ``decay`` (b), ``fit_days`` and ``r_squared`` (in log space).
    """
    observed = retention.where(F.col("days_since_registered") >= 1)
    if log_start is not None:
        observed = observed.where(
            F.date_add("registration_date", F.col("days_since_registered")) >= log_start)
    pooled = (
        observed.groupBy(F.col("eligible_instagram_tier").alias("instagram_tier"),
                 "days_since_registered")
        .agg(F.sum("retained_users").alias("retained"), F.sum("eligible_users").alias("eligible"))
        .withColumn("rate", F.try_divide(F.col("retained").cast("double"), F.col("eligible")))
    )
    x = F.log(F.col("days_since_registered").cast("double"))
    y = F.log(F.col("rate"))
    w = F.col("eligible").cast("double")
    usable = F.col("rate") > 0
    sums = pooled.groupBy("instagram_tier").agg(
        F.sum(F.when(usable, w)).alias("sw"),
        F.sum(F.when(usable, w * x)).alias("sx"),
        F.sum(F.when(usable, w * y)).alias("sy"),
        F.sum(F.when(usable, w * x * x)).alias("sxx"),
        F.sum(F.when(usable, w * x * y)).alias("sxy"),
        F.sum(F.when(usable, w * y * y)).alias("syy"),
        F.count(F.when(usable, F.lit(1))).alias("fit_days"),
        F.max("days_since_registered").alias("last_day"),
    )
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw")
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw")
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / F.col("sw")
    slope = F.when(F.col("fit_days") >= 2, F.try_divide(sxy_c, sxx_c))
    fits = sums.select(
        "instagram_tier",
        F.exp((F.col("sy") - slope * F.col("sx")) / F.col("sw")).alias("scale"),
        (-slope).alias("decay"),
        F.col("fit_days").cast("int").alias("fit_days"),
        F.when(slope.isNotNull() & (syy_c > 0), sxy_c * sxy_c / (sxx_c * syy_c))
        .alias("r_squared"),
        "last_day",
    )
    days = fits.select("*", F.explode(F.sequence(
        F.lit(1), F.col("last_day") + horizon_days)).alias("days_since_registered"))
    fitted = F.col("scale") * F.pow(F.col("d.days_since_registered").cast("double"),
                                    -F.col("decay"))
    # Users without a tier form their own group, so the tier key matches null-safely.
    on = (F.col("d.instagram_tier").eqNullSafe(F.col("p.instagram_tier"))
          & (F.col("d.days_since_registered") == F.col("p.days_since_registered")))
    return days.alias("d").join(pooled.alias("p"), on, "left").select(
        F.col("d.instagram_tier").alias("instagram_tier"),
        F.col("d.days_since_registered").cast("int").alias("days_since_registered"),
        F.coalesce(F.col("eligible"), F.lit(0)).cast("bigint").alias("eligible_users"),
        F.col("rate").alias("observed_rate"),
        F.when(fitted.isNotNull(), F.least(fitted, F.lit(1.0))).alias("fitted_rate"),
        "scale", "decay", "fit_days", "r_squared",
    )
