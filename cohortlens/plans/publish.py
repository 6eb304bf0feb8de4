"""Publishing all reports for a reporting date, as one version that readers see at once.

The report tables lie in a ``TableStore`` with one slot per reporting date. Twelve tables are written
first and then listed by a single commit: a reader, or a run that stops halfway, has all tables of
the old version or all of the new one. Other dates keep their versions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import activity as A
from cohortlens.operators import ledger as LG
from cohortlens.operators import profiles as PR
from cohortlens.plans import engagement as EN
from cohortlens.plans import kpis as K
from cohortlens.plans import ltv as LV
from cohortlens.plans import quality as Q
from cohortlens.plans import responsiveness as RS
from cohortlens.plans import retention as RT
from cohortlens.session import stored, temporary_tables
from cohortlens.sources.store import Change, StagedStore, TableStore
from cohortlens.sources.tables import Tables

REPORTS = ("cohort_retention", "cohort_ltv", "first_response", "post_engagement", "calendar_stickiness",
           "rolling_active_users", "rolling_stickiness", "retention_curve", "ltv_curve",
           "ads_per_eligible_user", "conversion_and_transactions", "sessions_by_install_age")


def record_dimension_checks(checks: DataFrame, target: str) -> DataFrame:
    """Keep the results of a dimension check with the time of the run; fail on repeated user ids.

    The results are on record before the run fails. Returns them without the time.
    """
    tables = TableStore(checks.sparkSession, target)
    now = dt.datetime.now(dt.timezone.utc)
    tables.commit(Change("dimension_checks", checks.withColumn("checked_at", F.lit(now)),
                         F.lit(now.strftime("%Y-%m"))))
    latest = tables.read("dimension_checks").where(F.col("checked_at") == F.lit(now)).drop("checked_at")
    Q.assert_dimensions_valid(latest).write.format("noop").mode("overwrite").save()
    return latest


class _Shared(NamedTuple):
    """Tables that the reports of all dates are computed from."""

    segments: DataFrame
    ledger: DataFrame
    activity: DataFrame
    user_days: DataFrame
    ads: DataFrame


def _shared_tables(t: Tables) -> _Shared:
    return _Shared(
        segments=stored(PR.user_segments(t.users, t.profile_insights, t.user_locations, t.locations), "segments"),
        ledger=stored(LG.fee_revenue_ledger(t.payments, t.users), "ledger"),
        # Each report checks the session lengths of the user-days that it uses.
        activity=stored(A.activity_user_days(t.app_events).join(
            RT.live_creator_ids(t.users), "user_id", "left_semi"), "activity"),
        user_days=stored(K.adjacent_user_days(A.activity_user_dates(t.app_events)), "user-days"),
        ads=stored(RT.ad_user_days(t.app_events), "ads"))


def _undated_reports(t: Tables) -> dict[str, DataFrame]:
    """Reports that don't depend on the reporting date."""
    threads = RS.deal_event_threads(t.app_events, t.users, t.deals)
    pairs = EN.matured_snapshot_pairs(t.post_snapshots, t.account_snapshots, t.users, repeats=True)
    return {
        "first_response": RS.first_response(threads, t.user_locations, t.locations),
        "post_engagement": EN.post_engagement(pairs, t.deal_media, t.deals, t.campaign_flavours,
                                              t.user_locations, t.locations)}


def _leading_reports(shared: _Shared, events: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Reports as of a date that other reports follow from."""
    members = PR.live_members(shared.segments, P.CREATOR_ROLES)
    return {
        "cohort_retention": RT.cohort_retention(members, shared.activity, as_of),
        "cohort_ltv": LV.cohort_ltv(LV.user_weekly_ltv(shared.ledger, as_of), shared.segments),
        "rolling_active_users": K.rolling_active_users(events, as_of, user_days=shared.user_days)}


def _other_reports(shared: _Shared, events: DataFrame, as_of: dt.date,
                   leading: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The other reports as of a date; curves and ratios are taken from the leading ones."""
    members = PR.live_members(shared.segments, P.CREATOR_ROLES)
    pooled = stored(RT.pooled_retention(leading["cohort_retention"]), "pooled-retention")
    return {
        "calendar_stickiness": K.calendar_stickiness(events, as_of, shared.user_days),
        "rolling_stickiness": K.stickiness_of(leading["rolling_active_users"]),
        "retention_curve": RT.retention_curve(pooled),
        "ltv_curve": LV.ltv_curve(leading["cohort_ltv"]),
        "ads_per_eligible_user": RT.ads_per_eligible_user(members, events, as_of, ads=shared.ads),
        "conversion_and_transactions": LV.conversion_and_transactions(shared.segments, shared.ledger, as_of),
        "sessions_by_install_age": RT.sessions_by_install_age(pooled)}


def publish_reports(t: Tables, target: str, as_of_dates: list[dt.date]) -> None:
    """Publish a version of every report for each date, in place of the date's earlier one.

    Stops before the first report when the user table has repeated ids.
    """
    record_dimension_checks(Q.validate_dimensions(
        t.users, t.profile_insights, t.locations, t.deals, t.user_locations, t.campaign_flavours), target)
    with temporary_tables():
        shared = _shared_tables(t)
        undated = {name: stored(rows, name) for name, rows in _undated_reports(t).items()}
        for as_of in sorted(set(as_of_dates)):
            tables = StagedStore(t.spark, target)
            leading = {name: tables.staged(_version(name, rows, as_of))
                       for name, rows in _leading_reports(shared, t.app_events, as_of).items()}
            others = undated | _other_reports(shared, t.app_events, as_of,
                                              {name: change.rows for name, change in leading.items()})
            tables.commit(*leading.values(), *[_version(name, rows, as_of) for name, rows in others.items()])


def _version(name: str, rows: DataFrame, as_of: dt.date) -> Change:
    return Change(name, rows, F.lit(str(as_of)), replace=True, slots=[str(as_of)])


def read_report(spark: SparkSession, target: str, name: str, as_of) -> DataFrame:
    """The published version of a report for a date."""
    return TableStore(spark, target).read(name, slots=[str(as_of)])


def published_rows(spark: SparkSession, target: str, as_of_dates: list[dt.date]) -> DataFrame:
    """``as_of, report_name, row_count`` of the published versions of some dates."""
    tables = TableStore(spark, target)
    return reduce(DataFrame.unionByName, [
        tables.read(name, slots=[str(as_of)]).agg(F.count("*").alias("row_count")).select(
            F.lit(as_of).cast("date").alias("as_of"), F.lit(name).alias("report_name"), "row_count")
        for as_of in sorted(set(as_of_dates)) for name in REPORTS])
