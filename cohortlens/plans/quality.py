"""Data-quality reports: dimension rule violations and dangling references.

Each check is an aggregate over one table, so a whole table is scanned once
per group of checks and only counts leave the executors. Reference checks
first reduce the child column to (value, row count), which shrinks a hot value
to one row before the join with the parent's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import parsing as X
from cohortlens.sources.tables import Tables


def _rows(table: str, checks: dict[str, Column], source: DataFrame) -> DataFrame:
    agg = source.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(name)
                       for name, expr in checks.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {stacked}) AS (check_name, failing_rows)"))


def _repeated_rows() -> Column:
    return F.sum(F.col("_n") - 1)


def validate_dimensions(users: DataFrame, profile_insights: DataFrame, locations: DataFrame,
                        deals: DataFrame, user_locations: DataFrame,
                        campaign_flavours: DataFrame) -> DataFrame:
    """One row per dimension check with the number of rows that break it (0 included)."""
    users_checks = _rows("users", {
        "users_null_role": F.count_if(F.col("role_id").isNull()),
        "users_unknown_role": F.count_if(F.col("role_id").isNotNull()
                                         & ~F.col("role_id").isin(*P.KNOWN_ROLES)),
        "users_null_is_test": F.count_if(F.col("is_test").isNull()),
        "users_birthday_out_of_range": F.count_if(
            (F.col("birthday") < F.lit("1920-01-01").cast("date"))
            | (F.col("birthday") > D.utc_date(F.col("created_at")))),
    }, users)
    ids = users.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    repeated_ids = _rows("users", {
        "users_repeated_id": F.sum(F.when(F.col("_n") > 1, F.col("_n")))}, ids)
    insights = _rows("profile_insights", {
        "profile_insights_bad_followers": F.count_if(F.col("followers").isNull()
                                                     | (F.col("followers") < 0))}, profile_insights)
    places = _rows("locations", {"locations_null_city": F.count_if(F.col("city").isNull())},
                   locations)
    deal_checks = _rows("deals", {
        "deals_deleted_before_created": F.count_if(F.col("deleted_at") < F.col("created_at"))},
        deals)
    ul = user_locations.groupBy(*user_locations.columns).agg(F.count(F.lit(1)).alias("_n"))
    ul_rows = _rows("user_locations", {"user_locations_repeated_row": _repeated_rows()}, ul)
    cf = campaign_flavours.groupBy(*campaign_flavours.columns).agg(F.count(F.lit(1)).alias("_n"))
    cf_rows = _rows("campaign_flavours", {"campaign_flavours_repeated_row": _repeated_rows()},
                    cf)
    parts = [repeated_ids, users_checks, insights, places, deal_checks, ul_rows, cf_rows]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def assert_dimensions_valid(checks: DataFrame) -> DataFrame:
    """The check rows, failing the query when any user id is repeated."""
    fail = (F.col("check_name") == "users_repeated_id") & (F.col("failing_rows") > 0)
    return checks.withColumn(
        "failing_rows",
        F.when(fail, F.raise_error(F.lit("users table has repeated ids")).cast("bigint"))
        .otherwise(F.col("failing_rows")))


# child table, child column, parent table, parent column, child text read as a number
LINKS = (
    ("user_locations", "user_id", "users", "id", False),
    ("user_locations", "location_id", "locations", "id", False),
    ("payments", "from_user_id", "users", "id", False),
    ("payments", "to_user_id", "users", "id", False),
    ("users", "instagram_user_insights_id", "profile_insights", "id", False),
    ("users", "tiktok_user_insights_id", "account_snapshots", "id", False),
    ("post_snapshots", "user_id", "users", "id", False),
    ("account_snapshots", "user_id", "users", "id", False),
    ("deal_media", "lwt_id", "deals", "id", False),
    ("deal_media", "media_id", "post_snapshots", "media_id", False),
    ("deals", "parent_job_id", "campaign_flavours", "campaign_id", False),
    ("app_events", "user_id", "users", "id", True),
    ("app_events", "event_prop_lwt_id", "deals", "id", True),
)


def orphan_check(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                 numeric_text: bool, link: str) -> DataFrame:
    """Child rows with a non-null value, those without a parent, and distinct orphan values."""
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    )
    key = X.to_whole_id(F.col("_v")) if numeric_text else F.col("_v")
    values = values.withColumn("_k", key)
    parents = parent.select(F.col(parent_column).alias("_p")).distinct().withColumn(
        "_found", F.lit(True))
    joined = values.join(parents, F.col("_k") == F.col("_p"), "left")
    orphan = F.col("_found").isNull()
    return joined.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_values"),
    )


def orphan_reference_report(tables: Tables) -> DataFrame:
    """One row per link between tables with checked, orphan rows and orphan values."""
    out = None
    for child, column, parent, parent_column, numeric in LINKS:
        part = orphan_check(tables.get(child), column, tables.get(parent), parent_column, numeric,
                            f"{child}.{column}>{parent}.{parent_column}")
        out = part if out is None else out.unionByName(part)
    return out
