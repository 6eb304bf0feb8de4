"""Post engagement: peak interactions per follower of matured, deal-linked posts.

A post snapshot is paired with its author's account snapshots taken on the
same UTC date (not an as-of join: a day without an account fetch is lost),
for post ages 7 to 90 days. The report takes each metric's own maximum per
post, creator and campaign flavour.

Because every metric is a maximum, the plan aggregates the pairs per post
*before* fanning out to campaign flavours, and only then joins the distinct
(post, flavour) pairs. The wide pair rows are never multiplied by flavours,
and the join to the snapshot history is on (account, date), which spreads a
prolific creator over their snapshot days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import dates as D
from cohortlens.functions import labels as L
from cohortlens.operators import profiles as PR
from cohortlens.operators.asof import with_last_known
from cohortlens.operators.quantiles import add_quantiles
from cohortlens.session import stored

COUNTERS = ("like_count", "comment_count", "play_count", "share_count", "save")
MATURITY = (7, 90)


def distinct_post_snapshots(post_snapshots: DataFrame) -> DataFrame:
    """One row per (media_id, created_at); copies of a fetch are identical rows."""
    return post_snapshots.dropDuplicates(["media_id", "created_at"])


def distinct_account_snapshots(account_snapshots: DataFrame) -> DataFrame:
    """One row per (id, created_at); copies of a fetch are identical rows."""
    return account_snapshots.dropDuplicates(["id", "created_at"])


def _matured_pairs_keyed(post_snapshots: DataFrame, account_snapshots: DataFrame,
                         users: DataFrame, maturity=MATURITY, repeats: bool = False) -> DataFrame:
    """Matured pairs, keeping the post snapshot's fetch time for coverage checks.

    Posts outside the age window go before anything is shuffled. ``repeats`` keeps the
    copies of a fetch, which saves two shuffles where only maxima are taken.
    """
    lo, hi = maturity
    posts = (
        post_snapshots
        .withColumn("date_post_data", D.utc_date(F.col("created_at")))
        .withColumn("date_posted_day", D.utc_date(F.col("date_posted")))
        .withColumn("post_maturity_days",
                    F.datediff(F.col("date_post_data"), F.col("date_posted_day")))
        .where(F.col("post_maturity_days").between(lo, hi))
    )
    if not repeats:
        posts = distinct_post_snapshots(posts)
        account_snapshots = distinct_account_snapshots(account_snapshots)
    authors = users.select(
        F.col("id").alias("_author"), F.col("tiktok_user_insights_id").alias("_account"),
        L.gender_label(F.col("gender")).alias("gender"), "birthday")
    accounts = account_snapshots.select(
        F.col("id").alias("_acc_id"),
        F.col("user_id").alias("account_user_id"),
        "handle",
        "followers",
        F.col("engagement_rate").alias("account_engagement_rate"),
        D.utc_date(F.col("created_at")).alias("date_followers_data"),
    )
    return (
        posts.join(authors, F.col("user_id") == F.col("_author"))
        .join(accounts, (F.col("_account") == F.col("_acc_id"))
              & (F.col("date_post_data") == F.col("date_followers_data")))
    )


def matured_snapshot_pairs(post_snapshots: DataFrame, account_snapshots: DataFrame,
                           users: DataFrame, maturity=MATURITY, repeats: bool = False) -> DataFrame:
    """Post snapshots paired with same-date account snapshots of the author, ages 7 to 90.

    With ``repeats``, copies of a fetch give copies of its pairs.
    """
    pairs = _matured_pairs_keyed(post_snapshots, account_snapshots, users, maturity, repeats)
    return pairs.select(
        "media_id",
        F.col("account_user_id").alias("user_id"),
        "handle",
        "gender",
        "birthday",
        F.col("date_posted_day").alias("date_posted"),
        *COUNTERS,
        "followers",
        "account_engagement_rate",
        F.col("post_maturity_days").cast("int"),
        "date_post_data",
        "date_followers_data",
    )


def post_campaign_flavours(deal_media: DataFrame, deals: DataFrame,
                           campaign_flavours: DataFrame) -> DataFrame:
    """Each delivered post with its deals, campaign and flavours (NULL flavour when none)."""
    flavours = campaign_flavours.select("campaign_id", "flavour_id").distinct()
    links = deal_media.select("media_id", "platform", "lwt_id").distinct()
    campaigns = deals.select(F.col("id").alias("_deal"), F.col("parent_job_id").alias("campaign_id"))
    return (
        links.join(campaigns, F.col("lwt_id") == F.col("_deal"), "left").drop("_deal")
        .join(flavours, "campaign_id", "left")
        .select("media_id", "platform", "lwt_id", "campaign_id", "flavour_id")
        .distinct()
    )


def _post_flavours(deal_media: DataFrame, deals: DataFrame, campaign_flavours: DataFrame,
                   platform: str = "tiktok") -> DataFrame:
    """Distinct (media_id, flavour_id) of posts linked to a deal on the platform."""
    attributed = post_campaign_flavours(
        deal_media.where(F.col("platform") == platform), deals, campaign_flavours)
    return attributed.select("media_id", "flavour_id").distinct()


def post_engagement(pairs: DataFrame, deal_media: DataFrame, deals: DataFrame,
                    campaign_flavours: DataFrame, user_locations: DataFrame,
                    locations: DataFrame) -> DataFrame:
    """Peak engagement per matured, deal-linked TikTok post and campaign flavour."""
    keys = ("media_id", "user_id", "handle", "date_posted", "gender", "birthday")
    peaks = (
        pairs.where(F.col("followers") > 0)
        .groupBy(*keys)
        .agg(
            F.max("date_post_data").alias("date_post_data"),
            F.max("date_followers_data").alias("date_followers_data"),
            F.max("post_maturity_days").alias("post_maturity_days"),
            *[F.max(c).alias(c) for c in COUNTERS],
            F.max("followers").alias("followers"),
            F.max("account_engagement_rate").alias("account_engagement_rate"),
        )
    )
    flavoured = peaks.join(_post_flavours(deal_media, deals, campaign_flavours), "media_id")
    homes = PR.user_latest_location(user_locations, locations).select(
        F.col("user_id").alias("_home_user"), "city", "country")
    located = flavoured.join(homes, F.col("user_id") == F.col("_home_user"), "left")
    interactions = (F.col("like_count") + F.col("comment_count") + F.col("share_count")
                    + F.col("save"))
    return located.select(
        "media_id", "user_id", "handle",
        L.canonical_city(F.col("city")).alias("city"),
        L.canonical_country(F.col("country")).alias("country"),
        "date_posted", "gender", "birthday", "flavour_id",
        D.years_between(F.col("date_posted"), F.col("birthday")).cast("int")
        .alias("age_when_posted"),
        L.peak_follower_tier(F.col("followers")).alias("tiktok_tier"),
        "date_post_data", "date_followers_data",
        F.col("post_maturity_days").cast("int"),
        *COUNTERS,
        "followers",
        F.round(interactions.cast("double") / F.col("followers"), 8).alias("post_engagement_rate"),
        "account_engagement_rate",
    )


def engagement_coverage(post_snapshots: DataFrame, account_snapshots: DataFrame,
                        users: DataFrame, maturity=MATURITY) -> DataFrame:
    """Per post: snapshots in the maturity window, those paired, and those with followers."""
    lo, hi = maturity
    window = (
        distinct_post_snapshots(post_snapshots)
        .withColumn("_age", F.datediff(D.utc_date(F.col("created_at")),
                                       D.utc_date(F.col("date_posted"))))
        .select("media_id", "created_at", F.col("_age").between(lo, hi).alias("_in"))
    )
    pairs = (
        _matured_pairs_keyed(post_snapshots, account_snapshots, users, maturity)
        .groupBy("media_id", "created_at")
        .agg(F.max(F.coalesce(F.col("followers") > 0, F.lit(False))).alias("_positive"))
        .withColumn("_matched", F.lit(True))
    )
    joined = window.join(pairs, ["media_id", "created_at"], "left")
    return joined.groupBy("media_id").agg(
        F.count_if("_in").cast("bigint").alias("window_snapshots"),
        F.count_if(F.col("_in") & F.coalesce(F.col("_matched"), F.lit(False))).cast("bigint")
        .alias("matched_snapshots"),
        F.count_if(F.col("_in") & F.coalesce(F.col("_positive"), F.lit(False))).cast("bigint")
        .alias("positive_snapshots"),
    )


def engagement_benchmark_by_tier(engagement: DataFrame) -> DataFrame:
    """Rate statistics per follower tier and gender, one row per post and handle."""
    reduced = stored(
        engagement.where(F.col("post_engagement_rate").isNotNull())
        .select("media_id", "handle", "tiktok_tier", "gender", "post_engagement_rate")
        .distinct(), "post-rates")
    keys = ("tiktok_tier", "gender")
    per_tier = reduced.groupBy(*keys).agg(
        F.count_distinct("media_id").cast("bigint").alias("posts"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("post_engagement_rate").alias("mean_rate"),
        F.max("post_engagement_rate").alias("max_rate"),
    )
    return add_quantiles(per_tier, reduced, keys, "post_engagement_rate", {"median_rate": "0.5"}).select(
        *keys, "posts", "rows", "mean_rate", "median_rate", "max_rate")


def engagement_by_flavour(engagement: DataFrame) -> DataFrame:
    """Posts, creators, mean rate and plays per campaign flavour (NULL is a flavour group)."""
    plays = (
        engagement.select("flavour_id", "media_id", "play_count").distinct()
        .groupBy("flavour_id").agg(F.sum("play_count").alias("plays"))
    )
    stats = engagement.groupBy("flavour_id").agg(
        F.count_distinct("media_id").cast("bigint").alias("posts"),
        F.count_distinct("user_id").cast("bigint").alias("creators"),
        F.avg("post_engagement_rate").alias("mean_rate"),
    )
    return stats.join(plays, stats["flavour_id"].eqNullSafe(plays["flavour_id"])).select(
        stats["flavour_id"], "posts", "creators", "mean_rate",
        plays["plays"].cast("bigint").alias("plays"))


def top_posts_by_flavour(engagement: DataFrame, k: int = 10) -> DataFrame:
    """The k most engaging posts per flavour (rate descending, media id ascending)."""
    best = (
        engagement.where(F.col("flavour_id").isNotNull() & F.col("post_engagement_rate").isNotNull())
        .groupBy("flavour_id", "media_id")
        .agg(F.max("post_engagement_rate").alias("post_engagement_rate"))
    )
    order = Window.partitionBy("flavour_id").orderBy(F.desc("post_engagement_rate"),
                                                     F.asc("media_id"))
    return (
        best.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("flavour_id", "rank", "media_id", "post_engagement_rate")
    )


def approx_engagement_quantiles(engagement: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate rate quantiles per tier from bounded-memory sketches; exact n, min, max."""
    rated = engagement.where(F.col("post_engagement_rate").isNotNull())
    qs = (0.25, 0.5, 0.75, 0.9, 0.99)
    sketch = F.percentile_approx("post_engagement_rate", list(qs), accuracy)
    grouped = rated.groupBy("tiktok_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        sketch.alias("_q"),
        F.min("post_engagement_rate").alias("min_rate"),
        F.max("post_engagement_rate").alias("max_rate"),
    )
    names = ("p25", "p50", "p75", "p90", "p99")
    return grouped.select("tiktok_tier", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                          "min_rate", "max_rate")


def creator_follower_growth(account_snapshots: DataFrame) -> DataFrame:
    """Monthly follower change per account: last minus first reading of the month."""
    snaps = distinct_account_snapshots(account_snapshots).where(F.col("followers").isNotNull())
    return (
        snaps.groupBy("id", D.month_start(D.utc_date(F.col("created_at"))).alias("month"))
        .agg(
            F.min_by("followers", "created_at").alias("first_followers"),
            F.max_by("followers", "created_at").alias("last_followers"),
            F.count_distinct("created_at").cast("bigint").alias("snapshots"),
        )
        .select("id", "month", "first_followers", "last_followers",
                (F.col("last_followers") - F.col("first_followers")).alias("change"), "snapshots")
    )


def post_daily_deltas(post_snapshots: DataFrame) -> DataFrame:
    """Day-over-day like and play growth per post, from each day's last reading.

    The window runs over one row per post and day, so its partitions are bounded
    by a post's lifetime in days.
    """
    daily = (
        distinct_post_snapshots(post_snapshots)
        .groupBy("media_id", D.utc_date(F.col("created_at")).alias("snapshot_date"))
        .agg(F.max_by(F.struct("like_count", "play_count"), "created_at").alias("_r"))
        .select("media_id", "snapshot_date", "_r.like_count", "_r.play_count")
    )
    prev = Window.partitionBy("media_id").orderBy("snapshot_date")
    return daily.select(
        "media_id", "snapshot_date",
        "like_count", (F.col("like_count") - F.lag("like_count").over(prev)).alias("like_delta"),
        "play_count", (F.col("play_count") - F.lag("play_count").over(prev)).alias("play_delta"),
    )


def engagement_growth_curve(post_snapshots: DataFrame, account_snapshots: DataFrame, users: DataFrame,
                            last_age: int = 90) -> DataFrame:
    """Engagement rate by age of the post and follower tier of its account.

    A post's last fetch of a day is set against the last follower count known at that time, so days
    without an account fetch count too.
    """
    day = D.utc_date(F.col("created_at"))
    age = F.datediff(day, D.utc_date(F.col("date_posted")))
    reading = F.struct("created_at", "user_id", sum(
        (F.col(c) for c in ("comment_count", "share_count", "save")), F.col("like_count")).alias("interactions"))
    readings = post_snapshots.where(age.between(0, last_age)).groupBy(
        "media_id", day.alias("day"), age.alias("post_age")).agg(F.max_by(reading, "created_at").alias("last"))
    accounts = users.where(F.col("tiktok_user_insights_id").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("tiktok_user_insights_id").alias("account"))
    readings = readings.select("post_age", "last.*").where("interactions is not null").join(accounts, "user_id")
    history = account_snapshots.where("followers > 0").select(F.col("id").alias("account"), "created_at", "followers")
    rates = with_last_known(readings, history, "account", "created_at", "followers").where("followers is not null")
    rates = stored(rates.select(
        L.peak_follower_tier(F.col("followers")).alias("tiktok_tier"), "post_age",
        (F.col("interactions") / F.col("followers")).alias("rate")), "daily-rates")
    keys = ("tiktok_tier", "post_age")
    curve = rates.groupBy(*keys).agg(F.count("*").alias("readings"), F.avg("rate").alias("mean_rate"))
    return add_quantiles(curve, rates, keys, "rate", {"median_rate": "0.5"})


def campaign_results(deals: DataFrame, deal_media: DataFrame, post_snapshots: DataFrame) -> DataFrame:
    """Deals, posts, creators and peak interactions of each campaign.

    Counters are reduced to one row per post before they meet campaigns; a post counts once in
    each campaign that it belongs to.
    """
    owned = deals.select(F.col("id").alias("lwt_id"), F.col("parent_job_id").alias("campaign_id"))
    media = owned.join(deal_media, "lwt_id")
    posts = media.where("platform = 'tiktok'").select("campaign_id", "media_id").distinct()
    peaks = post_snapshots.groupBy("media_id").agg(*[F.max(c).alias(c) for c in COUNTERS])
    names = dict(zip(COUNTERS, ("likes", "comments", "plays", "shares", "saves")))
    parts = [
        owned.groupBy("campaign_id").agg(F.count("*").alias("deals")),
        media.groupBy("campaign_id").agg(F.count_distinct("lwt_id").alias("delivered_deals")),
        posts.groupBy("campaign_id").agg(F.count("*").alias("tiktok_posts")),
        posts.join(peaks, "media_id").groupBy("campaign_id").agg(
            F.count("*").alias("measured_posts"), *[F.sum(c).alias(name) for c, name in names.items()]),
        posts.join(post_snapshots.select("media_id", "user_id").distinct(), "media_id")
        .groupBy("campaign_id").agg(F.count_distinct("user_id").alias("creators"))]
    joined = reduce(lambda one, two: one.join(two, "campaign_id", "left"), parts)
    order = ("deals", "delivered_deals", "tiktok_posts", "measured_posts", "creators", "plays", "likes",
             "comments", "shares", "saves")
    return joined.select("campaign_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in order])
