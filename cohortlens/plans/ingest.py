"""Loading the raw exports into typed tables, and merging snapshots batch by batch.

Typed loads keep every text value exactly as exported and add parsed columns next to it. The tables
lie in a ``TableStore``. A load adds the rows whose keys a table doesn't hold yet, so exports may
overlap, arrive late or be loaded again, and a stopped load can start over: no row is lost
or doubled, and dates that a late row belongs to keep their other rows.

The "latest snapshot" tables hold one row per post or account in buckets of keys. A batch reads
and rewrites only the buckets of the keys that it brings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import dates as D
from cohortlens.functions import parsing as X
from cohortlens.session import temporary_tables, stored
from cohortlens.sources.store import Change, TableStore, bucket, slots_of

# --- typed loads ------------------------------------------------------------------------------


def _length_ok() -> F.Column:
    length = F.col("event_prop_session_length")
    return length.isNull() | X.is_decimal_text(length)


def typed_app_events(app_events: DataFrame) -> DataFrame:
    """One typed row per event id with parsed ids and session length.

    Rows with an unparseable session length are excluded here and returned by
    ``quarantined_app_events``.
    """
    good = app_events.where(_length_ok()).dropDuplicates(["event_id"])
    return good.select(
        "event_id",
        "user_id",
        X.to_decimal(F.col("user_id")).alias("user_num"),
        "event_name",
        "created_at_timestamp",
        D.utc_date(F.col("created_at_timestamp")).alias("event_date"),
        "event_prop_lwt_id",
        X.to_decimal(F.col("event_prop_lwt_id")).alias("lwt_num"),
        "event_prop_creator_id",
        X.to_decimal(F.col("event_prop_creator_id")).alias("creator_num"),
        F.col("event_prop_session_length").cast(X.DECIMAL).alias("session_seconds"),
    )


def quarantined_app_events(app_events: DataFrame) -> DataFrame:
    """Raw rows whose session length is not decimal text, one per event id, unchanged."""
    return app_events.where(~_length_ok()).dropDuplicates(["event_id"])


def load_app_events(app_events: DataFrame, target: str) -> None:
    """Add an export to the tables ``app_events`` (by ``event_date``) and ``quarantined_app_events``."""
    with temporary_tables():
        tables = TableStore(app_events.sparkSession, target)
        date = D.utc_date(F.col("created_at_timestamp"))
        found = [("app_events", typed_app_events(app_events)),
                 ("quarantined_app_events", quarantined_app_events(app_events))]
        # An empty table takes all rows, so they are read once, by the commit.
        tables.commit(*[Change(name, tables.new_rows(name, stored(rows, name), ["event_id"], date)
                               if tables.slots(name) else rows, date) for name, rows in found])


def typed_payments(payments: DataFrame) -> DataFrame:
    """One row per transaction id with its id prefix and UTC date."""
    return payments.dropDuplicates(["transaction_id"]).select(
        "transaction_id",
        F.substring_index(F.col("transaction_id"), "_", 1).alias("prefix"),
        "from_user_id", "to_user_id",
        F.col("service_fee").cast("decimal(18,2)"),
        F.col("creator_service_fee").cast("decimal(18,2)"),
        "created_at",
        D.utc_date(F.col("created_at")).alias("created_date"),
    )


def load_payments(payments: DataFrame, target: str) -> None:
    """Add an export to the table ``payments``, kept by month of ``created_date``."""
    _load(typed_payments(payments), target, "payments", ["transaction_id"],
          F.date_format("created_date", "yyyy-MM"))


def _load(rows: DataFrame, target: str, table: str, keys: list[str], slot: Column) -> None:
    with temporary_tables():
        tables = TableStore(rows.sparkSession, target)
        tables.commit(Change(table, tables.new_rows(table, stored(rows, table), keys, slot), slot))


def typed_post_snapshots(post_snapshots: DataFrame) -> DataFrame:
    """One row per (media_id, created_at) with snapshot date, posting date and post age."""
    snaps = post_snapshots.dropDuplicates(["media_id", "created_at"])
    return snaps.select(
        *post_snapshots.columns,
        D.utc_date(F.col("created_at")).alias("snapshot_date"),
        D.utc_date(F.col("date_posted")).alias("posted_date"),
    ).withColumn("post_age_days", F.datediff(F.col("snapshot_date"), F.col("posted_date")))


def typed_account_snapshots(account_snapshots: DataFrame) -> DataFrame:
    """One row per (id, created_at) with the snapshot date."""
    snaps = account_snapshots.dropDuplicates(["id", "created_at"])
    return snaps.select(*account_snapshots.columns,
                        D.utc_date(F.col("created_at")).alias("snapshot_date"))


def load_post_snapshots(post_snapshots: DataFrame, target: str) -> None:
    """Add an export to the history ``post_snapshots``, kept by ``snapshot_date``."""
    _load(typed_post_snapshots(post_snapshots), target, "post_snapshots", ["media_id", "created_at"],
          F.col("snapshot_date"))


def load_account_snapshots(account_snapshots: DataFrame, target: str) -> None:
    """Add an export to the history ``account_snapshots``, kept by ``snapshot_date``."""
    _load(typed_account_snapshots(account_snapshots), target, "account_snapshots",
          ["id", "created_at"], F.col("snapshot_date"))


# --- latest-snapshot merges -------------------------------------------------------------------

POST_LATEST_COLUMNS = ("media_id", "user_id", "date_posted", "created_at", "like_count",
                       "comment_count", "play_count", "share_count", "save", "snapshot_count")
ACCOUNT_LATEST_COLUMNS = ("id", "user_id", "handle", "followers", "engagement_rate", "created_at",
                          "first_seen")


def merge_post_latest(state: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge new post snapshots into the per-post latest state.

    ``fresh`` has one row per (media_id, created_at), none of them merged before. A row is
    replaced only by a strictly newer snapshot, and ``snapshot_count`` grows by the new fetch times.
    """
    snapshot = F.struct("created_at", "user_id", "date_posted", "like_count", "comment_count",
                        "play_count", "share_count", "save")
    incoming = fresh.groupBy("media_id").agg(
        F.max_by(snapshot, F.col("created_at")).alias("_s"),
        F.count(F.lit(1)).alias("_n"))
    current = state.select("media_id", F.struct(
        "created_at", "user_id", "date_posted", "like_count", "comment_count", "play_count",
        "share_count", "save").alias("_c"), F.col("snapshot_count").alias("_k"))
    merged = current.join(incoming, "media_id", "full_outer")
    newest = F.when(F.col("_c").isNull(), F.col("_s")).when(F.col("_s").isNull(), F.col("_c")) \
        .when(F.col("_s")["created_at"] > F.col("_c")["created_at"], F.col("_s")) \
        .otherwise(F.col("_c"))
    return merged.select(
        "media_id",
        newest["user_id"].alias("user_id"),
        newest["date_posted"].alias("date_posted"),
        newest["created_at"].alias("created_at"),
        *[newest[c].alias(c) for c in ("like_count", "comment_count", "play_count",
                                       "share_count", "save")],
        (F.coalesce(F.col("_k"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).cast("bigint")
        .alias("snapshot_count"),
    )


def merge_account_latest(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of account snapshots into the per-account latest state.

    Replaying a batch changes nothing: the newest snapshot and the first-seen
    time are a maximum and a minimum.
    """
    snapshot = F.struct("created_at", "user_id", "handle", "followers", "engagement_rate")
    incoming = batch.groupBy("id").agg(
        F.max_by(snapshot, F.col("created_at")).alias("_s"),
        F.min("created_at").alias("_f"))
    current = state.select("id", F.struct("created_at", "user_id", "handle", "followers",
                                          "engagement_rate").alias("_c"),
                           F.col("first_seen").alias("_cf"))
    merged = current.join(incoming, "id", "full_outer")
    newest = F.when(F.col("_c").isNull(), F.col("_s")).when(F.col("_s").isNull(), F.col("_c")) \
        .when(F.col("_s")["created_at"] > F.col("_c")["created_at"], F.col("_s")) \
        .otherwise(F.col("_c"))
    return merged.select(
        "id",
        newest["user_id"].alias("user_id"),
        newest["handle"].alias("handle"),
        newest["followers"].alias("followers"),
        newest["engagement_rate"].alias("engagement_rate"),
        newest["created_at"].alias("created_at"),
        F.least(F.col("_cf"), F.col("_f")).alias("first_seen"),
    )


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


POST_LATEST_SCHEMA = (
    "media_id STRING, user_id BIGINT, date_posted TIMESTAMP, created_at TIMESTAMP, "
    "like_count BIGINT, comment_count BIGINT, play_count BIGINT, share_count BIGINT, "
    "save BIGINT, snapshot_count BIGINT")
ACCOUNT_LATEST_SCHEMA = (
    "id BIGINT, user_id BIGINT, handle STRING, followers BIGINT, engagement_rate DOUBLE, "
    "created_at TIMESTAMP, first_seen TIMESTAMP")


#: Parts that a new latest-snapshot table is cut into.
BUCKETS = 32


def _buckets(tables: TableStore, key: str, buckets: int) -> tuple[Column, int]:
    """Slots of a bucketed table; a table keeps the number of buckets that it began with."""
    number = int(tables.marks.get("buckets", buckets))
    return bucket(key, number), number


def upsert_post_latest(spark: SparkSession, state_path: str, batch: DataFrame,
                       buckets: int = BUCKETS) -> None:
    """Merge one batch into the stored post state.

    ``seen_posts`` holds the (media_id, created_at) pairs that were merged, by month, so that a
    replayed batch changes nothing; only the months that the batch brings are read.
    """
    with temporary_tables():
        tables = TableStore(spark, state_path)
        slot, buckets = _buckets(tables, "media_id", buckets)
        month = F.date_format("created_at", "yyyy-MM")
        fresh = stored(tables.new_rows("seen_posts", stored(batch, "post-batch"),
                                       ["media_id", "created_at"], month), "new-posts")
        current = tables.read("latest_posts", POST_LATEST_SCHEMA, slots_of(fresh, slot))
        tables.commit(Change("seen_posts", fresh.select("media_id", "created_at"), month),
                      Change("latest_posts", merge_post_latest(current, fresh), slot, replace=True),
                      buckets=buckets)


def upsert_account_latest(spark: SparkSession, state_path: str, batch: DataFrame,
                          buckets: int = BUCKETS) -> None:
    """Merge one batch into the stored account state."""
    with temporary_tables():
        tables = TableStore(spark, state_path)
        slot, buckets = _buckets(tables, "id", buckets)
        batch = stored(batch, "account-batch")
        current = tables.read("latest_accounts", ACCOUNT_LATEST_SCHEMA, slots_of(batch, slot))
        tables.commit(Change("latest_accounts", merge_account_latest(current, batch), slot, replace=True),
                      buckets=buckets)


def read_post_latest(spark: SparkSession, state_path: str) -> DataFrame:
    """The current per-post latest state."""
    return TableStore(spark, state_path).read("latest_posts", POST_LATEST_SCHEMA)


def read_account_latest(spark: SparkSession, state_path: str) -> DataFrame:
    """The current per-account latest state."""
    return TableStore(spark, state_path).read("latest_accounts", ACCOUNT_LATEST_SCHEMA)


def post_latest_metrics(post_snapshots: DataFrame) -> DataFrame:
    """The merged post state after merging the whole table as one batch."""
    spark = post_snapshots.sparkSession
    return merge_post_latest(empty_like(spark, POST_LATEST_SCHEMA),
                             post_snapshots.dropDuplicates(["media_id", "created_at"]))


def account_latest(account_snapshots: DataFrame) -> DataFrame:
    """The merged account state after merging the whole table as one batch."""
    spark = account_snapshots.sparkSession
    return merge_account_latest(empty_like(spark, ACCOUNT_LATEST_SCHEMA), account_snapshots)


def arrival_batches(df: DataFrame, batches: int) -> DataFrame:
    """Tag rows with a batch number 0..batches-1 following the table's row order.

    Row order is the order of the files and rows as read (arrival order). The
    tag comes from the position within the input split and the split number,
    so it needs no global sort.
    """
    with_pos = df.withColumn("_mid", F.monotonically_increasing_id())
    # Spark's ids encode the split number in the upper bits; splits follow file order.
    split = F.shiftright(F.col("_mid"), 33)
    counts = with_pos.groupBy(split.alias("_split")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    total = counts.select(F.sum("_n")).scalar()
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    pos = with_pos.join(offsets, split == F.col("_split")).withColumn(
        "_row", F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_split"), 33)))
    return pos.withColumn("batch", (F.col("_row") * batches / total).cast("int")).drop(
        "_mid", "_split", "_n", "_off", "_row")
