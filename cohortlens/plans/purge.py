"""Removing the personal data of users who deleted their account.

Cleaned versions of the tables are written beside the originals, never over them. Ledger and cohort
reports leave deleted users out anyway, so they stay as they are; payments and other people's events
keep their mentions, which are records of the other party too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import parsing as X
from cohortlens.sources.tables import Tables, table_path

#: Tables that hold personal data of account owners.
PURGED = ("users", "profile_insights", "user_locations", "app_events", "post_snapshots", "account_snapshots",
          "app_installs")


def _without(rows: DataFrame, value: F.Column, gone: DataFrame) -> DataFrame:
    """Rows whose ``value`` isn't in the one column of ``gone``; rows without a value stay."""
    return rows.join(gone.toDF("_gone"), value == F.col("_gone"), "left_anti")


def without_deleted_users(t: Tables, as_of=P.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The tables of ``PURGED`` without rows of users deleted on or before ``as_of``.

    Social profiles go with their owner, unless a remaining user is linked to the same one.
    """
    is_gone = F.coalesce(D.utc_date(F.col("deleted_at")) <= D.date_lit(as_of), F.lit(False))
    gone, kept = t.users.where(is_gone), t.users.where(~is_gone)
    ids = gone.select("id").distinct()
    own = lambda link: _without(gone.select(link).dropna().distinct(), F.col(link), kept.select(link).dropna().distinct())
    by_user = lambda name: _without(t.get(name), F.col("user_id"), ids)
    return {
        "users": kept,
        "profile_insights": _without(t.profile_insights, F.col("id"), own("instagram_user_insights_id")),
        "user_locations": by_user("user_locations"),
        "app_events": _without(t.app_events, X.to_whole_id(F.col("user_id")), ids),
        "post_snapshots": by_user("post_snapshots"),
        "account_snapshots": _without(by_user("account_snapshots"), F.col("id"), own("tiktok_user_insights_id")),
        "app_installs": by_user("app_installs")}


def purge_deleted_users(t: Tables, target: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Write the cleaned tables to ``<target>/<name>.parquet``; none may be there yet.

    Returns per table its rows before and how many were removed.
    """
    for name, rows in without_deleted_users(t, as_of).items():
        rows.write.parquet(table_path(target, name))
    cleaned = Tables(t.spark, target)
    count = lambda rows, sign: rows.agg(F.count("*").alias("n")).select(F.lit(sign).alias("sign"), "n")
    return reduce(DataFrame.unionByName, [
        count(t.get(name), 1).unionByName(count(cleaned.get(name), -1)).agg(
            F.sum(F.when(F.col("sign") == 1, F.col("n"))).alias("rows_before"),
            F.sum(F.col("sign") * F.col("n")).alias("removed_rows")).select(F.lit(name).alias("table_name"), "*")
        for name in PURGED])
