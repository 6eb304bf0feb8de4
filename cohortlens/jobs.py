"""One function per report, taking ``(spark, base_dir)`` and returning a DataFrame.

``base_dir`` is a folder holding the raw tables as ``<name>.parquet``. Each job
pins the session to UTC, reads the tables it needs with their declared schemas
and returns the lazily planned report; nothing runs until the caller writes or
collects it. Parameters such as ``as_of`` have the documented defaults and can
be passed as keyword arguments.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.operators import activity as A
from cohortlens.operators import ledger as LG
from cohortlens.operators import profiles as PR
from cohortlens.plans import active_bitmaps as AB
from cohortlens.plans import anonymise as AN
from cohortlens.plans import audience as AU
from cohortlens.plans import churn as CH
from cohortlens.plans import clusters as CL
from cohortlens.plans import engagement as EN
from cohortlens.plans import engagement_model as EM
from cohortlens.plans import forecast as FC
from cohortlens.plans import graph as GR
from cohortlens.plans import incremental as INC
from cohortlens.plans import ingest as IN
from cohortlens.plans import kpis as K
from cohortlens.plans import length_sketches as LS
from cohortlens.plans import ltv as LV
from cohortlens.plans import navigation as NV
from cohortlens.plans import publish as PB
from cohortlens.plans import purge as PU
from cohortlens.plans import recommend as RE
from cohortlens.plans import refunds as RF
from cohortlens.plans import responsiveness as RS
from cohortlens.plans import quality as Q
from cohortlens.plans import response_model as RM
from cohortlens.plans import retention as RT
from cohortlens.session import prepare_session
from cohortlens.sources.store import TableStore
from cohortlens.sources.tables import Tables, table_path
from cohortlens.streaming import jobs as ST


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, base_dir)


def _segments(t: Tables) -> DataFrame:
    return PR.user_segments(t.users, t.profile_insights, t.user_locations, t.locations)


# --- user dimension -------------------------------------------------------------------------

def user_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role, registration date, liveness, follower tier and home place per user."""
    return _segments(_tables(spark, base_dir))


def user_latest_location(spark: SparkSession, base_dir: str, type_id: int = 1) -> DataFrame:
    """Home place of each user: highest location id of the type, with city and country."""
    t = _tables(spark, base_dir)
    return PR.user_latest_location(t.user_locations, t.locations, type_id)


def creator_demographics(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Gender label, birthday, age and canonical home place per user."""
    t = _tables(spark, base_dir)
    return PR.creator_demographics(t.users, t.user_locations, t.locations, as_of)


def gender_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw gender spellings with their label and user counts."""
    return PR.gender_label_audit(_tables(spark, base_dir).users)


def daily_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, live and test accounts per registration date and role."""
    return PR.daily_registrations(_tables(spark, base_dir).users)


def creator_cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live creators per registration date, tier and metro bucket."""
    return PR.creator_cohort_sizes(_segments(_tables(spark, base_dir)))


def creator_demographic_mix(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Live creators by gender label, age band and follower tier."""
    t = _tables(spark, base_dir)
    demo = PR.creator_demographics(t.users, t.user_locations, t.locations, as_of)
    return PR.creator_demographic_mix(_segments(t), demo)


# --- retention ------------------------------------------------------------------------------

def cohort_retention(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Daily retention of live creators per registration cohort."""
    t = _tables(spark, base_dir)
    return RT.retention_report(t.users, t.profile_insights, t.user_locations, t.locations,
                               t.app_events, as_of)


def user_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per live creator and day: activity events, sessions and session length."""
    t = _tables(spark, base_dir)
    return RT.user_daily_activity(t.users, t.app_events)


def retention_curve(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Pooled retention rate per day since registration."""
    return RT.retention_curve(cohort_retention(spark, base_dir, as_of))


def retention_curve_fit(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF,
                        horizon_days: int = 365) -> DataFrame:
    """Power-law retention decay per follower tier, projected ``horizon_days`` ahead."""
    return RT.retention_curve_fit(cohort_retention(spark, base_dir, as_of), horizon_days,
                                  A.log_start(_tables(spark, base_dir).app_events))


def sessions_by_install_age(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Sessions per eligible and per retained creator by day since registration."""
    return RT.sessions_by_install_age(cohort_retention(spark, base_dir, as_of))


def ads_per_eligible_user(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF,
                          ad_names=P.AD_EVENTS) -> DataFrame:
    """Ad events per eligible creator per cohort and day since registration."""
    t = _tables(spark, base_dir)
    members = RT.creator_population(t.users, t.profile_insights, t.user_locations, t.locations)
    return RT.ads_per_eligible_user(members, t.app_events, as_of, ad_names)


# --- fee ledger and lifetime value ----------------------------------------------------------

def _ledger(t: Tables) -> DataFrame:
    return LG.fee_revenue_ledger(t.payments, t.users)


def fee_revenue_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace fee entries, one per qualifying payment side."""
    t = _tables(spark, base_dir)
    return LG.ledger_entries(t.payments, t.users)


def user_weekly_ltv(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per paying user and complete week: weekly and cumulative fees."""
    return LV.user_weekly_ltv(_ledger(_tables(spark, base_dir)), as_of)


def cohort_ltv(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Weekly cumulative fees and repeat rate per first-payment cohort, ordered for reading."""
    t = _tables(spark, base_dir)
    weekly = LV.user_weekly_ltv(_ledger(t), as_of)
    return LV.order_cohort_report(LV.cohort_ltv(weekly, _segments(t)))


def ltv_curve(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Average cumulative fees per user by role and week."""
    t = _tables(spark, base_dir)
    weekly = LV.user_weekly_ltv(_ledger(t), as_of)
    return LV.ltv_curve(LV.cohort_ltv(weekly, _segments(t)))


def first_payment_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """First fee-entry date per user and side, with that day's entries and revenue."""
    return LG.first_payment_date(_ledger(_tables(spark, base_dir)))


def daily_fee_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fee revenue, entries and paying users per day and side."""
    return LG.daily_fee_revenue(_ledger(_tables(spark, base_dir)))


def payment_exclusion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and fee totals per first rule that keeps a payment out of the ledger."""
    t = _tables(spark, base_dir)
    return LG.payment_exclusion_report(t.payments, t.users)


def repeat_collaborations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand-creator pairs linked by brand fees, with frequency and amounts."""
    return LG.pair_collaborations(_ledger(_tables(spark, base_dir)))


def brand_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand: fees, creators paid, repeat hiring and active span."""
    return LG.brand_scorecard(_ledger(_tables(spark, base_dir)))


def top_creators_by_revenue(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k creators with the most creator-side fees."""
    return LG.top_creators_by_revenue(_ledger(_tables(spark, base_dir)), k)


def conversion_and_transactions(spark: SparkSession, base_dir: str,
                                as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per registration date and role: registered, converted users and fee entries."""
    t = _tables(spark, base_dir)
    return LV.conversion_and_transactions(_segments(t), _ledger(t), as_of)


def time_to_first_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from registration to first fee entry per registration month and side."""
    t = _tables(spark, base_dir)
    return LV.time_to_first_payment(_segments(t), _ledger(t))


# --- responsiveness -------------------------------------------------------------------------

def _threads(t: Tables) -> DataFrame:
    return RS.deal_event_threads(t.app_events, t.users, t.deals)


def _responses(t: Tables) -> DataFrame:
    return RS.first_response(_threads(t), t.user_locations, t.locations)


def deal_event_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal events since the log start, numbered within their thread."""
    return _threads(_tables(spark, base_dir))


def first_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per deal thread: first brand move, the reply that counts and its delay."""
    return _responses(_tables(spark, base_dir))


def next_actor_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per deal thread: whether the next actor after the first brand move is an influencer."""
    return RS.next_actor_status(_threads(_tables(spark, base_dir)))


def response_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer share and delay per country bucket, metro bucket and month."""
    return RS.response_rate_by_segment(_responses(_tables(spark, base_dir)))


def response_time_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quantiles of the response delay per creator follower tier and first move."""
    t = _tables(spark, base_dir)
    return RS.response_time_by_tier(_responses(t), _segments(t))


def approx_response_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of response delay per month."""
    return RS.approx_response_delay_quantiles(_responses(_tables(spark, base_dir)))


def deal_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of deal creation: live deals reaching each stage."""
    t = _tables(spark, base_dir)
    return RS.deal_funnel(t.deals, t.app_events)


def deal_stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from first offer to acceptance, delivery and payment per deal."""
    return RS.deal_stage_durations(_tables(spark, base_dir).app_events)


# --- post engagement ------------------------------------------------------------------------

def _pairs(t: Tables) -> DataFrame:
    return EN.matured_snapshot_pairs(t.post_snapshots, t.account_snapshots, t.users)


def _engagement(t: Tables) -> DataFrame:
    pairs = EN.matured_snapshot_pairs(t.post_snapshots, t.account_snapshots, t.users, repeats=True)
    return EN.post_engagement(pairs, t.deal_media, t.deals, t.campaign_flavours,
                              t.user_locations, t.locations)


def matured_snapshot_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post snapshots paired with same-date account snapshots, post ages 7 to 90."""
    return _pairs(_tables(spark, base_dir))


def post_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak engagement per matured deal-linked TikTok post and campaign flavour."""
    return _engagement(_tables(spark, base_dir))


def post_campaign_flavours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered posts with their deals, campaign and flavours."""
    t = _tables(spark, base_dir)
    return EN.post_campaign_flavours(t.deal_media, t.deals, t.campaign_flavours)


def engagement_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post: matured snapshots, those paired with an account snapshot, those usable."""
    t = _tables(spark, base_dir)
    return EN.engagement_coverage(t.post_snapshots, t.account_snapshots, t.users)


def engagement_benchmark_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement-rate statistics per follower tier and gender."""
    return EN.engagement_benchmark_by_tier(_engagement(_tables(spark, base_dir)))


def engagement_by_flavour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, creators, mean rate and plays per campaign flavour."""
    return EN.engagement_by_flavour(_engagement(_tables(spark, base_dir)))


def top_posts_by_flavour(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most engaging posts of each campaign flavour."""
    return EN.top_posts_by_flavour(_engagement(_tables(spark, base_dir)), k)


def approx_engagement_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate engagement-rate quantiles per follower tier."""
    return EN.approx_engagement_quantiles(_engagement(_tables(spark, base_dir)))


def creator_follower_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly follower change per social account."""
    return EN.creator_follower_growth(_tables(spark, base_dir).account_snapshots)


def post_daily_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day like and play growth per post."""
    return EN.post_daily_deltas(_tables(spark, base_dir).post_snapshots)


# --- dashboard metrics ----------------------------------------------------------------------

def calendar_stickiness(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per date: DAU, calendar-month active users and their ratio."""
    return K.calendar_stickiness(_tables(spark, base_dir).app_events, as_of)


def rolling_active_users(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF,
                         days: int = 30) -> DataFrame:
    """Per date: DAU and exact distinct users of the trailing window."""
    return K.rolling_active_users(_tables(spark, base_dir).app_events, as_of, days)


def rolling_stickiness(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF,
                       days: int = 30) -> DataFrame:
    """Per date: DAU over trailing-window active users."""
    return K.rolling_stickiness(_tables(spark, base_dir).app_events, as_of, days)


def weekly_active_users(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Distinct active users and user-days per Sunday-start week."""
    return K.weekly_active_users(_tables(spark, base_dir).app_events, as_of)


def event_volume_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily events, raw rows and users per exact event name."""
    return K.event_volume_by_name(_tables(spark, base_dir).app_events)


def approx_distinct_users_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched distinct users per date and event name."""
    return K.approx_distinct_users_by_event(_tables(spark, base_dir).app_events)


def approx_rolling_active_users(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF,
                                days: int = 30) -> DataFrame:
    """Sketched daily and trailing active users."""
    return K.approx_rolling_active_users(_tables(spark, base_dir).app_events, as_of, days)


def hourly_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity events and users by weekday and hour."""
    return K.hourly_activity_profile(_tables(spark, base_dir).app_events)


def session_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily concluded-session lengths: count, total, extremes and median."""
    return K.session_length_distribution(_tables(spark, base_dir).app_events)


def user_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last activity, active days and events per known user."""
    t = _tables(spark, base_dir)
    return K.user_activity_span(t.users, t.app_events)


def dau_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active creators per follower tier and metro bucket."""
    t = _tables(spark, base_dir)
    return K.dau_by_segment(RT.user_daily_activity(t.users, t.app_events), _segments(t))


def dormant_creators(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    """Live creators active before but not in the last days."""
    t = _tables(spark, base_dir)
    return K.dormant_creators(RT.user_daily_activity(t.users, t.app_events), as_of, days)


def user_conversion_funnel(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per registration week: creators active, in a deal and paid."""
    t = _tables(spark, base_dir)
    return K.user_conversion_funnel(_segments(t), t.app_events, _ledger(t), as_of)


def heavy_hitter_users(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Users producing at least the given share of events."""
    return K.heavy_hitter_users(_tables(spark, base_dir).app_events, share)


def stratified_event_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A reproducible sample of about the given fraction of each event name."""
    return K.stratified_event_sample(_tables(spark, base_dir).app_events, fraction, seed)


def creator_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creator: responsiveness, fees and best post engagement."""
    t = _tables(spark, base_dir)
    return K.creator_scorecard(t.users, _responses(t), _ledger(t), _engagement(t))


# --- growth, refunds and campaigns ----------------------------------------------------------

def weekly_growth_accounting(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """New, retained, returned and lost users per complete week."""
    return AU.weekly_growth_accounting(_tables(spark, base_dir).app_events, as_of)


def approx_audience_overlap(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Estimated active users that any two weeks have in common."""
    return AU.approx_audience_overlap(_tables(spark, base_dir).app_events, as_of)


def payment_conversion_curve(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Share of brands and creators with a first fee by day since registration."""
    t = _tables(spark, base_dir)
    return AU.payment_conversion_curve(_segments(t), _ledger(t), t.payments, as_of)


def cohort_retention_by_flavour(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Daily retention of creators, split by the campaign flavours of their first deal."""
    t = _tables(spark, base_dir)
    flavours = RT.first_deal_flavours(t.app_events, t.deals, t.campaign_flavours)
    return RT.cohort_retention_by_flavour(t.users, t.app_events, flavours, as_of)


def navigation_flow(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Which event follows which within a visit, and where visits start and end."""
    return NV.navigation_flow(_tables(spark, base_dir).app_events, gap_minutes)


def creator_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each brand, the creators it hasn't hired yet that similar brands hired."""
    t = _tables(spark, base_dir)
    creators = t.users.where(F.col("role_id").isin(*P.CREATOR_ROLES)).select(F.col("id").alias("creator_id"))
    return RE.creator_recommendations(
        LG.pair_collaborations(_ledger(t)).join(creators, "creator_id", "left_semi"), k)


def brand_retention(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Weekly return rate of brands after their first fee."""
    return AU.brand_retention(_ledger(_tables(spark, base_dir)), as_of)


def sessions_since_install(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Sessions per creator by date of the first app install and days since."""
    t = _tables(spark, base_dir)
    creators = RT.live_creator_ids(t.users)
    return AU.sessions_since_install(creators, RT.user_daily_activity(t.users, t.app_events), t.app_installs,
                                     A.log_start(t.app_events), as_of)


def gross_merchandise_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly gross value of brand charges, refunds, fees and take rate."""
    t = _tables(spark, base_dir)
    return RF.gross_merchandise_value(t.payments, t.users, t.payment_amounts)


def ltv_net_of_refunds(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF, weeks: int = 26) -> DataFrame:
    """Fees of each paying user's first weeks with refunds taken off."""
    t = _tables(spark, base_dir)
    return RF.ltv_net_of_refunds(_ledger(t), t.payments, t.payment_amounts, as_of, weeks)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disagreements between the payment ledger and the processor's gross amounts."""
    t = _tables(spark, base_dir)
    return RF.payment_reconciliation(t.payments, t.payment_amounts)


def campaign_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each campaign delivered: deals, posts, creators, plays and interactions."""
    t = _tables(spark, base_dir)
    return EN.campaign_results(t.deals, t.deal_media, t.post_snapshots)


def engagement_growth_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement rate by post age and follower tier, from the last known follower counts."""
    t = _tables(spark, base_dir)
    return EN.engagement_growth_curve(t.post_snapshots, t.account_snapshots, t.users)


# --- data quality ---------------------------------------------------------------------------

def validate_dimensions(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Rule violations per dimension check, kept with the run's time; fails on repeated user ids."""
    t = _tables(spark, base_dir)
    checks = Q.validate_dimensions(t.users, t.profile_insights, t.locations, t.deals,
                                   t.user_locations, t.campaign_flavours)
    return PB.record_dimension_checks(checks, state or INC.new_state_folder(spark, "checks"))


def orphan_reference_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dangling references per link between tables."""
    return Q.orphan_reference_report(_tables(spark, base_dir))


# --- publishing and sharing -----------------------------------------------------------------

def publish_reports(spark: SparkSession, base_dir: str, as_of_dates=P.PUBLISHED_DATES,
                    state: str | None = None) -> DataFrame:
    """Publish the four reports and eight dashboard tables for each reporting date.

    Returns the number of rows per date and report. ``state`` is the folder of the published tables.
    """
    t = _tables(spark, base_dir)
    dates = [D.as_date(d) for d in as_of_dates]
    state = state or INC.new_state_folder(spark, "published")
    PB.publish_reports(t, state, dates)
    return PB.published_rows(spark, state, dates)


def anonymised_export(spark: SparkSession, base_dir: str, key: str | None = None,
                      state: str | None = None) -> DataFrame:
    """Copy all raw tables with people's identifiers replaced by pseudonyms.

    The copies go to ``state``, as ``<name>.parquet``. Without a ``key`` the pseudonyms come from a random
    one that nobody keeps. Returns counts per replaced column.
    """
    t = _tables(spark, base_dir)
    state = state or INC.new_state_folder(spark, "anonymised")
    AN.write_anonymised(t, state, key or secrets.token_hex())
    return AN.describe_copies(Tables(spark, state))


def purge_deleted_users(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF,
                        state: str | None = None) -> DataFrame:
    """Write the raw tables without personal data of users who deleted their account.

    The cleaned tables go to ``state``, as ``<name>.parquet``. Returns rows and removed rows per table.
    """
    t = _tables(spark, base_dir)
    return PU.purge_deleted_users(t, state or INC.new_state_folder(spark, "purged"), as_of)


# --- typed loads and maintained tables ------------------------------------------------------
#
# ``state`` names the folder where a job keeps its tables. Calling the job again with the same
# folder resumes it: what was loaded stays, new rows are added. Without one, a job begins
# anew in a folder of its own under the session's checkpoint folder.

def _load(spark: SparkSession, base_dir: str, state: str | None, table: str, load, typed) -> DataFrame:
    export = _tables(spark, base_dir).get(table)
    state = state or INC.new_state_folder(spark, table)
    load(export, state)
    return TableStore(spark, state).read(table, typed(export).schema)


def ingest_app_events(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Load the event export into the typed event table, one row per event id."""
    return _load(spark, base_dir, state, "app_events", IN.load_app_events, IN.typed_app_events)


def ingest_payments(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Load the payment ledger into the typed payment table, one row per transaction id."""
    return _load(spark, base_dir, state, "payments", IN.load_payments, IN.typed_payments)


def ingest_post_snapshots(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Add the post snapshots to their typed history."""
    return _load(spark, base_dir, state, "post_snapshots", IN.load_post_snapshots,
                 IN.typed_post_snapshots)


def ingest_account_snapshots(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Add the account snapshots to their typed history."""
    return _load(spark, base_dir, state, "account_snapshots", IN.load_account_snapshots,
                 IN.typed_account_snapshots)


def _merge_batches(df: DataFrame, batches: int, merge) -> None:
    """Call ``merge(batch, number)`` for each of ``batches`` parts of a table in arrival order."""
    tagged = IN.arrival_batches(df, batches).checkpoint(eager=True)
    for b in range(batches):
        merge(tagged.where(F.col("batch") == b).drop("batch"), b)


def upsert_post_latest_metrics(spark: SparkSession, base_dir: str, batches: int = 4,
                               state: str | None = None) -> DataFrame:
    """Latest snapshot per post, merged into a stored state batch by batch in arrival order."""
    t = _tables(spark, base_dir)
    state = state or INC.new_state_folder(spark, "post-latest")
    _merge_batches(t.post_snapshots, batches, lambda df, _: IN.upsert_post_latest(spark, state, df))
    return IN.read_post_latest(spark, state)


def upsert_account_latest(spark: SparkSession, base_dir: str, batches: int = 4,
                          state: str | None = None) -> DataFrame:
    """Latest snapshot per account, merged into a stored state batch by batch in arrival order."""
    t = _tables(spark, base_dir)
    state = state or INC.new_state_folder(spark, "account-latest")
    _merge_batches(t.account_snapshots, batches,
                   lambda df, _: IN.upsert_account_latest(spark, state, df))
    return IN.read_account_latest(spark, state)


def refresh_daily_activity(spark: SparkSession, base_dir: str, batches: int = 4,
                           state: str | None = None) -> DataFrame:
    """Per-user daily activity maintained batch by batch over the export in arrival order.

    A stopped run resumes after its last batch if it is given the same export, ``batches`` and ``state``.
    """
    t = _tables(spark, base_dir)
    state = state or INC.new_state_folder(spark, "daily-activity")
    _merge_batches(t.app_events, batches, lambda df, b: INC.refresh_daily_activity(df, b, state))
    return INC.read_daily_activity(t.users, state)


def refresh_monthly_session_lengths(spark: SparkSession, base_dir: str, batches: int = 4,
                                    state: str | None = None) -> DataFrame:
    """Estimated quantiles of session length per month, from sketches kept current per date."""
    t = _tables(spark, base_dir)
    state = state or INC.new_state_folder(spark, "length-sketches")
    _merge_batches(t.app_events, batches, lambda df, _: LS.add_sessions(df, state))
    return LS.monthly_session_lengths(spark, state)


def refresh_rolling_active_users(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF, days: int = 30,
                                 batches: int = 4, state: str | None = None) -> DataFrame:
    """Exact daily and trailing active users from bitmaps that are kept current batch by batch."""
    t = _tables(spark, base_dir)
    state = state or INC.new_state_folder(spark, "active-bitmaps")
    _merge_batches(t.app_events, batches, lambda df, _: AB.add_active_users(df, state))
    return AB.rolling_active_users(spark, state, as_of, days)


# --- streaming ------------------------------------------------------------------------------
#
# A stream also keeps its checkpoint in the ``state`` folder, so a later call reads new files only.

def _stream_dirs(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    state = state or INC.new_state_folder(spark, name)
    return f"{state}/tables", f"{state}/checkpoint"


def stream_app_events_to_table(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Typed event table loaded by a file stream over the event export."""
    _tables(spark, base_dir)
    tables, checkpoint = _stream_dirs(spark, "typed-events", state)
    ST.stream_app_events_to_table(spark, table_path(base_dir, "app_events"), tables, checkpoint)
    return ST.read_typed_events(spark, tables)


def stream_daily_active_users(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Daily active users maintained by a file stream over the event export."""
    _tables(spark, base_dir)
    tables, checkpoint = _stream_dirs(spark, "stream-dau", state)
    ST.stream_daily_active_users(spark, table_path(base_dir, "app_events"), tables, checkpoint)
    return ST.read_daily_active_users(spark, tables)


def stream_user_daily_activity(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Per-user daily activity maintained by a file stream over the event export."""
    t = _tables(spark, base_dir)
    tables, checkpoint = _stream_dirs(spark, "stream-activity", state)
    ST.stream_user_daily_activity(spark, table_path(base_dir, "app_events"), tables, checkpoint)
    return INC.read_daily_activity(t.users, tables)


def stream_post_latest_metrics(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Latest metrics per post maintained by a file stream over the snapshot export."""
    _tables(spark, base_dir)
    tables, checkpoint = _stream_dirs(spark, "stream-post-latest", state)
    ST.stream_post_latest_metrics(spark, table_path(base_dir, "post_snapshots"), tables, checkpoint)
    return IN.read_post_latest(spark, tables)


def stream_first_response(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Deal-thread first responses maintained by a file stream over the event export."""
    t = _tables(spark, base_dir)
    tables, checkpoint = _stream_dirs(spark, "stream-first-response", state)
    ST.stream_first_response(spark, table_path(base_dir, "app_events"), t.users, t.deals,
                             t.user_locations, t.locations, tables, checkpoint)
    return ST.read_first_response(spark, tables)


# --- graph and scoring reports --------------------------------------------------------------

def marketplace_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of users linked by qualifying fee payments."""
    return GR.marketplace_components(_ledger(_tables(spark, base_dir)))


def creator_influence_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stationary score of a damped walk along brand fee money."""
    return GR.creator_influence_rank(_ledger(_tables(spark, base_dir)))


def churn_prediction(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Chance that each new live creator is inactive in days 30-59, from their first week."""
    t = _tables(spark, base_dir)
    members = RT.creator_population(t.users, t.profile_insights, t.user_locations, t.locations)
    activity = A.population_activity(A.activity_user_days(t.app_events), members)
    return CH.churn_prediction(members, activity, _ledger(t), as_of, A.log_start(t.app_events))


def ltv_forecast(spark: SparkSession, base_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """26-week cumulative fee forecast of each paying user from their first four weeks."""
    t = _tables(spark, base_dir)
    weekly = LV.user_weekly_ltv(_ledger(t), as_of, max_week=FC.HORIZON_LAST_WEEK)
    return FC.ltv_forecast(weekly, _segments(t))


def creator_clustering(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Behavioural segments of creators from activity, responsiveness, fees and engagement."""
    t = _tables(spark, base_dir)
    scorecard = K.creator_scorecard(t.users, _responses(t), _ledger(t), _engagement(t))
    return CL.creator_clustering(t.users, scorecard, K.user_activity_span(t.users, t.app_events), k)


def response_likelihood_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that a creator answers a brand's first move, per deal thread."""
    t = _tables(spark, base_dir)
    log_end = t.app_events.select(F.max("created_at_timestamp")).scalar()
    return RM.response_likelihood_model(_responses(t), _segments(t), _ledger(t), log_end)


def engagement_rate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted peak engagement rate of matured deal-linked posts from early signals."""
    t = _tables(spark, base_dir)
    return EM.engagement_rate_model(_engagement(t), t.post_snapshots, t.account_snapshots, t.users)
