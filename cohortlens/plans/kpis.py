"""Dashboard metrics: active users, stickiness, activity health and per-user spans.

Distinct users over a sliding window cannot be computed with a windowed
``count(DISTINCT …)``. ``rolling_active_users`` is exact without one: each
active user-day ``d`` adds +1 on ``d`` and -1 on ``min(next active day of the
user, d + days)``, so a running sum of the deltas over the date spine is the
number of users active in the trailing window. It needs two rows per user-day
instead of ``days`` rows, and its only global step runs over one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import parsing as X
from cohortlens.operators import activity as A
from cohortlens.operators import profiles as PR
from cohortlens.operators.quantiles import add_quantiles
from cohortlens.session import stored


def _dated_user_days(app_events: DataFrame, as_of) -> DataFrame:
    return A.activity_user_dates(app_events).where(
        F.col("activity_date") <= D.date_lit(as_of))


def adjacent_user_days(user_days: DataFrame) -> DataFrame:
    """The date of each user-day with the user's active dates before and after it.

    Reports for several dates can share these rows: a later date than ``as_of`` changes nothing in them.
    """
    by_user = Window.partitionBy("user_id").orderBy("activity_date")
    return user_days.select("activity_date", F.lag("activity_date").over(by_user).alias("previous_date"),
                            F.lead("activity_date").over(by_user).alias("next_date"))


def _adjacent_until(app_events: DataFrame, as_of, user_days: DataFrame | None) -> DataFrame:
    if user_days is None:
        return adjacent_user_days(_dated_user_days(app_events, as_of))
    return user_days.where(F.col("activity_date") <= D.date_lit(as_of))


def _through_next_date(per_date: DataFrame, as_of) -> DataFrame:
    """Each row of a one-row-per-date table repeated for every date up to the next row's.

    Adds ``activity_date`` (from the row's ``d`` up to the day before the next
    ``d``, or through ``as_of`` for the last row), so the result covers every
    calendar day from the first ``d`` on without a separate date spine. The
    window is global but runs over one row per date.
    """
    order = Window.orderBy("d")
    following = F.coalesce(F.date_sub(F.lead("d").over(order), 1), D.date_lit(as_of))
    return per_date.select("*", following.alias("_last")).select(
        "*", F.explode(F.sequence(F.col("d"), F.col("_last"))).alias("activity_date"))


def rolling_active_users(app_events: DataFrame, as_of=P.DEFAULT_AS_OF, days: int = 30,
                         user_days: DataFrame | None = None) -> DataFrame:
    """Per date: daily active users and distinct users active in the trailing ``days`` days.

    The user-days are read once: each becomes a +1 row on its date (which also
    counts it for DAU) and a -1 row where its trailing window ends, and every
    later step runs over one row per date. ``user_days`` may give the
    ``adjacent_user_days`` of the events if they are at hand.
    """
    user_days = _adjacent_until(app_events, as_of, user_days)
    nxt = F.col("next_date")
    horizon = F.date_add(F.col("activity_date"), days)
    ends = user_days.select(
        "activity_date",
        F.when(nxt.isNull() | (nxt > horizon), horizon).otherwise(nxt).alias("_end"))
    marks = ends.select(F.explode(F.array(
        F.struct(F.col("activity_date").alias("d"), F.lit(1).alias("delta"),
                 F.lit(1).alias("start")),
        F.struct(F.col("_end").alias("d"), F.lit(-1).alias("delta"), F.lit(0).alias("start")),
    )).alias("m")).select("m.*").where(F.col("d") <= D.date_lit(as_of))
    per_date = marks.groupBy("d").agg(F.sum("delta").alias("delta"),
                                      F.sum("start").alias("dau"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_date.select("d", "dau", F.sum("delta").over(running).alias("mau"))
    filled = _through_next_date(totals, as_of)
    return filled.select(
        "activity_date",
        F.when(F.col("activity_date") == F.col("d"), F.col("dau")).otherwise(F.lit(0))
        .cast("bigint").alias("dau"),
        F.col("mau").cast("bigint").alias("mau"),
    )


def stickiness_of(rolling: DataFrame) -> DataFrame:
    """Rolling active users with DAU over trailing MAU; NULL when MAU is 0."""
    return rolling.withColumn(
        "stickiness", F.try_divide(F.col("dau").cast("double"), F.col("mau")))


def rolling_stickiness(app_events: DataFrame, as_of=P.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """DAU over trailing MAU per date; NULL when MAU is 0."""
    return stickiness_of(rolling_active_users(app_events, as_of, days))


def calendar_stickiness(app_events: DataFrame, as_of=P.DEFAULT_AS_OF,
                        user_days: DataFrame | None = None) -> DataFrame:
    """Per date: DAU, distinct users of its calendar month up to ``as_of``, and their ratio.

    The user-days are read once. A user-day is the user's first of its month when
    the user's previous active day lies in an earlier month; per date these
    firsts are summed, and the month's distinct users are the sum of its dates'
    firsts, a window over one row per date. ``user_days`` may give the
    ``adjacent_user_days`` of the events if they are at hand.
    """
    user_days = _adjacent_until(app_events, as_of, user_days)
    prev = F.col("previous_date")
    month = D.month_start(F.col("activity_date"))
    firsts = user_days.select(
        "activity_date",
        (prev.isNull() | (D.month_start(prev) != month)).alias("_first_in_month"))
    per_date = firsts.groupBy(F.col("activity_date").alias("d")).agg(
        F.count(F.lit(1)).alias("dau"), F.count_if("_first_in_month").alias("new"))
    filled = _through_next_date(per_date, as_of)
    real = F.col("activity_date") == F.col("d")
    dau_c = F.when(real, F.col("dau")).otherwise(F.lit(0)).cast("bigint")
    in_month = Window.partitionBy(D.month_start(F.col("activity_date")))
    mau_c = F.sum(F.when(real, F.col("new")).otherwise(F.lit(0))).over(in_month).cast("bigint")
    return filled.select(
        "activity_date", dau_c.alias("dau"), mau_c.alias("mau"),
    ).select("activity_date", "dau", "mau",
             F.try_divide(F.col("dau").cast("double"), F.col("mau")).alias("stickiness"))


def weekly_active_users(app_events: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Distinct active users and active user-days per Sunday-start week."""
    user_days = _dated_user_days(app_events, as_of).withColumn(
        "week_start", D.week_start_sunday(F.col("activity_date")))
    per_user = user_days.groupBy("week_start", "user_id").agg(F.count(F.lit(1)).alias("_days"))
    return per_user.groupBy("week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("wau"),
        F.sum("_days").cast("bigint").alias("active_days"),
    )


def event_volume_by_name(app_events: DataFrame) -> DataFrame:
    """Per UTC date and exact event name: distinct events, raw rows, users and user-less events.

    Copies of an event share its date, name and user, so one shuffle by these serves all counts.
    Events without a user are dealt to many tasks by their id.
    """
    keys = ["event_date", "event_name", "user_id", "_part"]
    rows = app_events.select(
        D.utc_date(F.col("created_at_timestamp")).alias("event_date"), "event_name", "user_id",
        F.when(F.col("user_id").isNull(), F.col("event_id") % 1000).alias("_part"), "event_id",
    ).repartition(A.event_tasks(app_events), *keys)
    per_event = rows.groupBy(*keys, "event_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_user = per_event.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_events"), F.sum("_copies").alias("_copies"))
    return per_user.groupBy("event_date", "event_name").agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.count("user_id").cast("bigint").alias("users"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("_events"))), F.lit(0))
        .cast("bigint").alias("null_users"),
    )


def approx_distinct_users_by_event(app_events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC date and event name: sketched distinct users and exact distinct events.

    The HyperLogLog sketch has a fixed size (2^lg_k buckets, about 1% relative
    error) and counts exactly while a group holds few distinct users, so small
    groups are not distorted.
    """
    keys = ["event_date", "event_name", "event_id"]
    per_event = app_events.select(
        D.utc_date(F.col("created_at_timestamp")).alias("event_date"), "event_name", "event_id", "user_id",
    ).repartition(A.event_tasks(app_events), *keys).groupBy(*keys).agg(F.first("user_id").alias("user_id"))
    return per_event.groupBy("event_date", "event_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint")
        .alias("users_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
    )


def approx_rolling_active_users(app_events: DataFrame, as_of=P.DEFAULT_AS_OF, days: int = 30,
                                lg_k: int = 16) -> DataFrame:
    """Daily and trailing active users from mergeable HyperLogLog sketches.

    One sketch per date (fixed size, 2^lg_k buckets) is built from the user-days;
    each date's trailing estimate unions the sketches of its ``days`` dates. Work
    after the first aggregate is proportional to dates times ``days``, not users.
    """
    user_days = _dated_user_days(app_events, as_of)
    sketches = user_days.groupBy(F.col("activity_date").alias("d")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("_sk"))
    # Each date's sketch is sent to the dates whose trailing window holds it.
    spread = sketches.select(
        "d", "_sk",
        F.explode(F.sequence(F.col("d"), F.least(F.date_add(F.col("d"), days - 1),
                                                 D.date_lit(as_of)))).alias("_t"))
    per_date = spread.groupBy(F.col("_t").alias("d")).agg(
        F.max(F.when(F.col("_t") == F.col("d"), F.hll_sketch_estimate("_sk")))
        .alias("dau_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("mau_estimate"),
    )
    # Dates no window reaches (a long gap without activity) have no users at all.
    filled = _through_next_date(per_date, as_of)
    real = F.col("activity_date") == F.col("d")
    return filled.select(
        "activity_date",
        F.coalesce(F.when(real, F.col("dau_estimate")), F.lit(0)).cast("bigint")
        .alias("dau_estimate"),
        F.coalesce(F.when(real, F.col("mau_estimate")), F.lit(0)).cast("bigint")
        .alias("mau_estimate"),
    )


def hourly_activity_profile(app_events: DataFrame) -> DataFrame:
    """Activity events and distinct users by UTC weekday (1 = Sunday) and hour."""
    acts = A.distinct_events(
        A.filter_events(app_events, P.ACTIVITY_EVENTS).select("event_id", "user_id",
                                                               "created_at_timestamp"))
    return acts.groupBy(
        F.dayofweek("created_at_timestamp").alias("weekday"),
        F.hour("created_at_timestamp").alias("hour"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
    )


def session_length_distribution(app_events: DataFrame) -> DataFrame:
    """Per UTC date: concluded sessions with a length, their total, extremes and lower median."""
    sessions = A.distinct_events(
        A.filter_events(app_events, (P.SESSION_EVENT,))
        .where(F.col("event_prop_session_length").isNotNull())
        .select("event_id", "created_at_timestamp", "event_prop_session_length"))
    lengths = stored(sessions.select(
        D.utc_date(F.col("created_at_timestamp")).alias("session_date"),
        X.strict_decimal(F.col("event_prop_session_length"), "session length").alias("len")),
        "session-lengths")
    per_date = lengths.groupBy("session_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("len").cast(X.DECIMAL).alias("total_seconds"),
        F.min("len").cast(X.DECIMAL).alias("min_seconds"),
        F.max("len").cast(X.DECIMAL).alias("max_seconds"),
    )
    return add_quantiles(per_date, lengths, ["session_date"], "len", {"median_seconds": "0.5"})


def user_activity_span(users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Per known user: first and last activity date, active days, events, days after registration."""
    days = A.activity_user_days(app_events)
    spans = days.groupBy("user_id").agg(
        F.min("activity_date").alias("first_active_date"),
        F.max("activity_date").alias("last_active_date"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
        F.sum("events").cast("bigint").alias("events"),
    )
    known = users.select(F.col("id").alias("user_id"),
                         D.utc_date(F.col("created_at")).alias("_reg"))
    return spans.join(known, "user_id").select(
        "user_id", "first_active_date", "last_active_date", "active_days", "events",
        F.datediff(F.col("first_active_date"), F.col("_reg")).alias("days_after_registration_first"),
    )


def dau_by_segment(daily_activity: DataFrame, segments: DataFrame) -> DataFrame:
    """Daily active creators, sessions and session time per follower tier and metro bucket."""
    seg = A.dealt_by_user(segments.select("user_id", "instagram_tier", "cities"))
    return daily_activity.join(seg, "user_id").groupBy(
        "activity_date", "instagram_tier", "cities"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.coalesce(F.sum("session_length"), F.lit(0)).cast(X.DECIMAL).alias("session_length"),
    )


def dormant_creators(daily_activity: DataFrame, as_of=P.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Live creators active before but not in the last ``days`` dates ending at ``as_of``."""
    as_of_d = D.date_lit(as_of)
    past = daily_activity.where(F.col("activity_date") <= as_of_d)
    per_user = past.groupBy("user_id").agg(
        F.max("activity_date").alias("last_active_date"),
        F.count(F.lit(1)).cast("bigint").alias("active_days_total"),
    )
    return per_user.where(
        F.col("last_active_date") < F.date_sub(as_of_d, days - 1)
    ).select(
        "user_id", "last_active_date",
        F.datediff(as_of_d, F.col("last_active_date")).alias("idle_days"),
        "active_days_total",
    )


def user_conversion_funnel(segments: DataFrame, app_events: DataFrame, ledger: DataFrame,
                           as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per registration week: live creators, and those active, in a deal and paid by ``as_of``."""
    as_of_d = D.date_lit(as_of)
    members = PR.live_members(segments).where(F.col("registration_date") <= as_of_d).select(
        "user_id", "registration_date")
    deal_names = P.DEAL_EVENTS
    touched = (
        A.filter_events(app_events, (*P.ACTIVITY_EVENTS, *deal_names))
        .select(X.to_whole_id(F.col("user_id")).alias("user_id"),
                D.utc_date(F.col("created_at_timestamp")).alias("d"),
                F.col("event_name").isin(*P.ACTIVITY_EVENTS).alias("_act"),
                F.col("event_name").isin(*deal_names).alias("_deal"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "d").agg(F.max("_act").alias("_act"), F.max("_deal").alias("_deal"))
    )
    earned = (
        ledger.where(F.col("role_type") == "creator")
        .select("user_id", F.col("transaction_date").alias("d")).distinct()
        .withColumn("_earn", F.lit(True))
    )
    steps = (
        touched.unionByName(earned, allowMissingColumns=True)
        .join(members, "user_id")
        .where(F.col("d").between(F.col("registration_date"), as_of_d))
        .groupBy("user_id")
        .agg(F.max(F.coalesce("_act", F.lit(False))).alias("_act"),
             F.max(F.coalesce("_deal", F.lit(False))).alias("_deal"),
             F.max(F.coalesce("_earn", F.lit(False))).alias("_earn"))
    )
    flags = members.join(steps, "user_id", "left")
    return flags.groupBy(D.week_start_sunday(F.col("registration_date")).alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("registered"),
        F.count_if(F.coalesce("_act", F.lit(False))).cast("bigint").alias("active"),
        F.count_if(F.coalesce("_deal", F.lit(False))).cast("bigint").alias("in_deal"),
        F.count_if(F.coalesce("_earn", F.lit(False))).cast("bigint").alias("earned"),
    )


def heavy_hitter_users(app_events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users producing at least ``share`` of all events (counted once per event id).

    Counts are exact per-user totals from a partially aggregated ``groupBy``;
    the total is a scalar subquery, so no value is collected to the driver.
    """
    per_event = app_events.groupBy("event_id").agg(F.first("user_id").alias("user_id"))
    counts = per_event.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    total = counts.select(F.sum("c")).scalar()
    return counts.where(F.col("user_id").isNotNull() & (F.col("c") >= F.lit(share) * total)).select(
        "user_id", F.col("c").cast("bigint").alias("est_events"),
        (F.col("c") / total).cast("double").alias("est_share"))


def stratified_event_sample(app_events: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """About ``fraction`` of the events of each name, chosen by a seeded hash of the event id.

    Inclusion depends only on ``event_id`` and ``seed``, so every name is
    sampled at the same rate (a Bernoulli sample per stratum), reruns return the
    same rows, and copies of an event are kept or dropped together.
    """
    bucket = F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(1_000_000_007))
    picked = app_events.where(bucket < F.lit(int(fraction * 1_000_000_007)))
    return A.distinct_events(picked).select(
        "event_id", "user_id", "event_name", "created_at_timestamp", "event_prop_lwt_id",
        "event_prop_creator_id", "event_prop_session_length")


def creator_scorecard(users: DataFrame, responses: DataFrame, ledger: DataFrame,
                      engagement: DataFrame) -> DataFrame:
    """Per creator: deal responsiveness, creator fees and best post engagement in one row.

    Each source is aggregated to one row per user first; the three per-user
    tables are then outer-combined, so no source is multiplied by another.
    """
    answered = F.col("influencer_response_status") == "Influencer answered"
    threads = stored(responses.select(
        X.whole_id_of(F.col("creator_id")).alias("user_id"), answered.alias("is_answered"),
        F.when(answered, F.col("time_diff_seconds")).alias("delay")), "creator-threads")
    resp = add_quantiles(
        threads.groupBy("user_id").agg(F.count(F.lit(1)).alias("threads"),
                                       F.count_if("is_answered").alias("answered")),
        threads, ["user_id"], "delay", {"median_delay": "0.5"})
    fees = ledger.where(F.col("role_type") == "creator").groupBy("user_id").agg(
        F.sum("revenue").alias("creator_fees"),
        F.count_distinct("transaction_date").alias("paid_days"))
    posts = engagement.groupBy("user_id").agg(
        F.count_distinct("media_id").alias("posts"),
        F.max("post_engagement_rate").alias("best_rate"))
    creators = users.where(F.col("role_id").isin(*P.CREATOR_ROLES)).select(
        F.col("id").alias("user_id")).distinct()
    combined = (
        resp.join(fees, "user_id", "full_outer").join(posts, "user_id", "full_outer")
        .join(creators, "user_id", "left_semi")
    )
    return combined.select(
        "user_id",
        F.coalesce(F.col("threads"), F.lit(0)).cast("bigint").alias("threads"),
        F.coalesce(F.col("answered"), F.lit(0)).cast("bigint").alias("answered"),
        F.col("median_delay").cast("bigint").alias("median_delay_seconds"),
        F.coalesce(F.col("creator_fees"), F.lit(0)).cast("decimal(28,2)").alias("creator_fees"),
        F.coalesce(F.col("paid_days"), F.lit(0)).cast("bigint").alias("paid_days"),
        F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"),
        F.col("best_rate").cast("double").alias("best_rate"),
    )
