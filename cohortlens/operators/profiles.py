"""User dimension operators: home place, segments and demographics.

All joins here are left equi-joins from a user-grained table to dimensions
with unique keys (insights, locations), so they never multiply user rows. No
broadcast is forced: adaptive execution broadcasts a side only after measuring
that it is below ``spark.sql.autoBroadcastJoinThreshold``, and keeps a
sort-merge join when a dimension is large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import labels as L


def latest_location(user_locations: DataFrame, type_id: int = 1) -> DataFrame:
    """Home place of each user: the highest location id of the given type.

    Time and row order play no part, and repeated rows change nothing because
    a maximum ignores them. Output: ``user_id, location_id``.
    """
    return (
        user_locations.where(F.col("user_location_type_id") == type_id)
        .groupBy("user_id")
        .agg(F.max("location_id").alias("location_id"))
    )


def user_latest_location(user_locations: DataFrame, locations: DataFrame,
                         type_id: int = 1) -> DataFrame:
    """Home place with its city and country; unknown location ids keep NULL text."""
    home = latest_location(user_locations, type_id)
    places = locations.select(F.col("id").alias("location_id"), "city", "country")
    return home.join(places, "location_id", "left").select("user_id", "location_id", "city",
                                                            "country")


def attach_location(df: DataFrame, user_col: str, user_locations: DataFrame,
                    locations: DataFrame, type_id: int = 1) -> DataFrame:
    """Add ``home_location_id``, ``city`` and ``country`` of ``df[user_col]``."""
    home = user_latest_location(user_locations, locations, type_id).select(
        F.col("user_id").alias("_home_user"),
        F.col("location_id").alias("home_location_id"), "city", "country")
    return df.join(home, F.col(user_col) == F.col("_home_user"), "left").drop("_home_user")


def user_segments(users: DataFrame, profile_insights: DataFrame, user_locations: DataFrame,
                  locations: DataFrame, other_city: str = P.RETENTION.other_city) -> DataFrame:
    """One row per user with role, registration date, liveness, tier and place.

    Tier and place are the current values, not those at registration.
    """
    insights = profile_insights.select(F.col("id").alias("_insight_id"), "followers")
    base = users.select(
        F.col("id").alias("user_id"), "role_id", "created_at", "deleted_at", "is_test",
        "instagram_user_insights_id")
    joined = base.join(insights, F.col("instagram_user_insights_id") == F.col("_insight_id"),
                       "left")
    joined = attach_location(joined, "user_id", user_locations, locations)
    return joined.select(
        "user_id",
        "role_id",
        L.role_label(F.col("role_id"), P.COHORT_ROLE_LABELS).alias("role_type"),
        D.utc_date(F.col("created_at")).alias("registration_date"),
        L.is_live(F.col("deleted_at"), F.col("is_test")).alias("is_live"),
        L.follower_tier(F.col("followers")).alias("instagram_tier"),
        "home_location_id",
        "city",
        "country",
        L.metro_bucket(F.col("city"), other_city).alias("cities"),
    )


def live_members(segments: DataFrame, roles=P.CREATOR_ROLES) -> DataFrame:
    """Segment rows of live users with one of the given roles."""
    return segments.where(F.col("role_id").isin(*roles) & F.col("is_live"))


def creator_demographics(users: DataFrame, user_locations: DataFrame, locations: DataFrame,
                         as_of: dt.date | str = P.DEFAULT_AS_OF) -> DataFrame:
    """Per user: gender label, birthday, age at ``as_of`` and canonical home place."""
    base = users.select(F.col("id").alias("user_id"), "gender", "birthday")
    located = attach_location(base, "user_id", user_locations, locations)
    return located.select(
        "user_id",
        L.gender_label(F.col("gender")).alias("gender"),
        "birthday",
        D.years_between(D.date_lit(as_of), F.col("birthday")).cast("int").alias("age_years"),
        L.canonical_city(F.col("city")).alias("city"),
        L.canonical_country(F.col("country")).alias("country"),
    )


def gender_label_audit(users: DataFrame) -> DataFrame:
    """Each raw gender text (NULL included) with its label and user count."""
    return (
        users.groupBy(F.col("gender").alias("raw_gender"))
        .agg(F.count(F.lit(1)).alias("users"))
        .select("raw_gender", L.gender_label(F.col("raw_gender")).alias("label"), "users")
    )


def daily_registrations(users: DataFrame) -> DataFrame:
    """New, live and test accounts per UTC registration date and role code."""
    live = L.is_live(F.col("deleted_at"), F.col("is_test"))
    return (
        users.groupBy(D.utc_date(F.col("created_at")).alias("registration_date"), "role_id")
        .agg(
            F.count(F.lit(1)).alias("new_users"),
            F.count_if(live).alias("live_users"),
            F.count_if(F.col("is_test").eqNullSafe(True)).alias("test_users"),
        )
    )


def creator_cohort_sizes(segments: DataFrame) -> DataFrame:
    """Live creators per registration date, follower tier and metro bucket."""
    return (
        live_members(segments)
        .groupBy("registration_date", "instagram_tier", "cities")
        .agg(F.count(F.lit(1)).alias("eligible_users"))
    )


def creator_demographic_mix(segments: DataFrame, demographics: DataFrame) -> DataFrame:
    """Live creators counted by gender label, age band and follower tier."""
    members = live_members(segments).select("user_id", "instagram_tier")
    demo = demographics.select("user_id", "gender", "age_years")
    return (
        members.join(demo, "user_id", "left")
        .groupBy("gender", L.age_band(F.col("age_years")).alias("age_band"), "instagram_tier")
        .agg(F.count(F.lit(1)).alias("creators"))
    )
