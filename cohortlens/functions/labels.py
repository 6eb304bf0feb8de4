"""Segment labels: roles, follower tiers, metro buckets, countries, genders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import presets as P

# Leading or trailing Unicode white space (tabs, newlines, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def role_label(role_id: Column, labels: P.RoleLabels) -> Column:
    """Role code to a label; unmatched codes and NULL get ``labels.default``."""
    expr = None
    for code, label in labels.mapping:
        expr = F.when(role_id == code, label) if expr is None else expr.when(role_id == code, label)
    default = F.lit(labels.default).cast("string")
    return default if expr is None else expr.otherwise(default)


def follower_tier(followers: Column, fallback: str = P.NO_SOCIAL_TIER) -> Column:
    """Tier of a follower count; NULL or negative counts take the fallback."""
    expr = F.when(followers.isNull() | (followers < 0), F.lit(fallback))
    for label, low in P.FOLLOWER_TIERS:
        expr = expr.when(followers >= low, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def peak_follower_tier(max_followers: Column) -> Column:
    """Tier of a maximum follower count, from the top band down; below 10,000 is Nano."""
    expr = None
    for label, low in P.FOLLOWER_TIERS[:-1]:
        cond = max_followers >= low
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(P.FOLLOWER_TIERS[-1][0]))


def metro_bucket(city: Column, other: str, cities: Sequence[str] = P.METRO_CITIES,
                 label: str = P.METRO_LABEL) -> Column:
    """Metro label for the exact metro city names, ``other`` for the rest and NULL."""
    return F.when(city.isin(*cities), F.lit(label)).otherwise(F.lit(other))


def canonical_city(city: Column, cities: Sequence[str] = P.METRO_CITIES,
                   label: str = P.METRO_LABEL) -> Column:
    """Fold metro cities into the metro label; other names and NULL pass through."""
    return F.when(city.isin(*cities), F.lit(label)).otherwise(city)


def country_bucket(country: Column, other: str = P.RESPONSIVENESS_OTHER_COUNTRY) -> Column:
    """Home country label for its spellings, ``other`` for the rest and NULL."""
    return F.when(country.isin(*P.HOME_COUNTRY_ALIASES), F.lit(P.HOME_COUNTRY_LABEL)).otherwise(
        F.lit(other))


def canonical_country(country: Column) -> Column:
    """Rename 'United States' to 'USA'; other values and NULL pass through."""
    return F.when(country == "United States", F.lit(P.HOME_COUNTRY_LABEL)).otherwise(country)


def unicode_trim(text: Column) -> Column:
    """Strip leading and trailing Unicode white space, not only ASCII spaces."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def gender_label(gender: Column) -> Column:
    """Free-text gender to Female, Male, Non-binary or Other.

    The text is trimmed of Unicode white space and lower-cased; nothing else is
    normalised, so accented or full-width spellings stay unmatched.
    """
    key = F.lower(unicode_trim(gender))
    expr = None
    for label, synonyms in P.GENDER_SYNONYMS:
        cond = key.isin(*synonyms)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(P.GENDER_OTHER))


def is_live(deleted_at: Column, is_test: Column) -> Column:
    """Not soft-deleted and not flagged as a test account (unknown counts as real)."""
    return deleted_at.isNull() & ~F.coalesce(is_test, F.lit(False))


def is_verified_live(deleted_at: Column, is_test: Column) -> Column:
    """Not soft-deleted and flagged exactly as a real account (unknown is excluded)."""
    return deleted_at.isNull() & is_test.eqNullSafe(False)


def age_band(age: Column) -> Column:
    """Age bands used by the demographic mix; implausible ages are 'unknown'."""
    return (
        F.when(age.isNull() | (age < 13) | (age > 100), "unknown")
        .when(age <= 17, "13-17")
        .when(age <= 24, "18-24")
        .when(age <= 34, "25-34")
        .when(age <= 44, "35-44")
        .otherwise("45+")
    )
