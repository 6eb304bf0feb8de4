"""Payment-ledger operators: fee entries, exclusion reasons and per-user firsts.

Revenue is the marketplace's fee, not the payment amount: a brand charge
credits the paying brand with ``service_fee`` and a creator transfer credits
the paid creator with ``creator_service_fee``. Only positive fees count, so
refunds never subtract.

The ledger is deduplicated on ``transaction_id`` (a uniform hash shuffle) and
then checked against the user table twice, once per party. Those joins go to a
one-row-per-user projection (id, role, liveness); adaptive execution broadcasts
it when it measures small and otherwise splits a hot payer's partition with
its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.functions import labels as L

REVENUE = "decimal(18,2)"


def _party(users: DataFrame, prefix: str) -> DataFrame:
    return users.select(
        F.col("id").alias(f"{prefix}_id"),
        F.col("role_id").alias(f"{prefix}_role"),
        F.col("deleted_at").isNull().alias(f"{prefix}_undeleted"),
        F.col("is_test").eqNullSafe(False).alias(f"{prefix}_real"),
    )


def with_parties(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Payments with payer and payee role and flags; unknown parties give NULLs."""
    payer = _party(users, "payer")
    payee = _party(users, "payee")
    return (
        payments.join(payer, F.col("from_user_id") == F.col("payer_id"), "left")
        .join(payee, F.col("to_user_id") == F.col("payee_id"), "left")
    )


def _side_columns(df: DataFrame) -> DataFrame:
    prefix2 = F.substring(F.col("transaction_id"), 1, 2)
    brand = prefix2.isin(*P.BRAND_FEE_PREFIXES)
    creator = prefix2.isin(*P.CREATOR_FEE_PREFIXES)
    fee = F.when(brand, F.col("service_fee")).when(creator, F.col("creator_service_fee"))
    return df.withColumn("_brand", brand).withColumn("_creator", creator).withColumn("_fee", fee)


def fee_revenue_ledger(payments: DataFrame, users: DataFrame) -> DataFrame:
    """One fee entry per qualifying payment side.

    Both parties must exist, be undeleted and be flagged exactly as real
    accounts. Brand entries need a ``ch``/``py``/``pi`` id (case matters), a
    positive ``service_fee`` and a payer with the brand role; creator entries
    need a ``tr`` id, a positive ``creator_service_fee`` and a payee with a
    creator role. Output: ``transaction_id, transaction_date, user_id,
    role_type, revenue``.
    """
    unique = payments.dropDuplicates(["transaction_id"])
    candidates = _side_columns(unique).where(F.col("_fee") > 0)
    checked = with_parties(candidates, users).where(
        F.coalesce(F.col("payer_undeleted") & F.col("payer_real")
                   & F.col("payee_undeleted") & F.col("payee_real"), F.lit(False))
    )
    brand_ok = F.col("_brand") & (F.col("payer_role") == P.ROLE_BRAND)
    creator_ok = F.col("_creator") & F.col("payee_role").isin(*P.CREATOR_ROLES)
    entries = checked.where(brand_ok | creator_ok)
    return entries.select(
        "transaction_id",
        D.utc_date(F.col("created_at")).alias("transaction_date"),
        F.when(F.col("_brand"), F.col("from_user_id")).otherwise(F.col("to_user_id"))
        .alias("user_id"),
        F.when(F.col("_brand"), F.lit("brand")).otherwise(F.lit("creator")).alias("role_type"),
        F.col("_fee").cast(REVENUE).alias("revenue"),
        F.when(F.col("_brand"), F.col("to_user_id")).otherwise(F.col("from_user_id"))
        .alias("counterparty_id"),
    )


def brand_charges(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Payments that meet every rule of a brand's fee entry except the one on the fee, once each."""
    charges = _side_columns(payments.dropDuplicates(["transaction_id"])).where("_brand")
    return with_parties(charges, users).where(
        F.col("payer_undeleted") & F.col("payer_real") & F.col("payee_undeleted") & F.col("payee_real")
        & (F.col("payer_role") == P.ROLE_BRAND)).select(payments.columns)


def ledger_entries(payments: DataFrame, users: DataFrame) -> DataFrame:
    """The fee ledger with its published columns only."""
    return fee_revenue_ledger(payments, users).drop("counterparty_id")


def payment_exclusion_report(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Rows and fee totals per first rule that keeps a payment out of the fee ledger.

    Copies of a payment after the first are ``repeated_row``; the first copy
    goes on to the other rules in order: ``unknown_prefix``, ``no_fee``,
    ``unknown_party``, ``deleted_party``, ``test_party``, ``wrong_role``,
    else ``kept``.
    """
    copies = payments.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("_copies"))
    sided = with_parties(_side_columns(copies), users)
    reason = (
        F.when(~(F.col("_brand") | F.col("_creator")), "unknown_prefix")
        .when(F.col("_fee").isNull() | (F.col("_fee") <= 0), "no_fee")
        .when(F.col("payer_id").isNull() | F.col("payee_id").isNull(), "unknown_party")
        .when(~(F.col("payer_undeleted") & F.col("payee_undeleted")), "deleted_party")
        .when(~(F.col("payer_real") & F.col("payee_real")), "test_party")
        .when(F.col("_brand") & ~F.coalesce(F.col("payer_role") == P.ROLE_BRAND, F.lit(False)),
              "wrong_role")
        .when(F.col("_creator")
              & ~F.coalesce(F.col("payee_role").isin(*P.CREATOR_ROLES), F.lit(False)),
              "wrong_role")
        .otherwise("kept")
    )
    first = sided.select(reason.alias("reason"), F.lit(1).alias("_rows"), "service_fee",
                         "creator_service_fee")
    repeats = sided.where(F.col("_copies") > 1).select(
        F.lit("repeated_row").alias("reason"),
        (F.col("_copies") - 1).alias("_rows"),
        (F.col("service_fee") * (F.col("_copies") - 1)).alias("service_fee"),
        (F.col("creator_service_fee") * (F.col("_copies") - 1)).alias("creator_service_fee"),
    )
    return (
        first.unionByName(repeats)
        .groupBy("reason")
        .agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.sum("service_fee").cast("decimal(28,2)").alias("service_fee"),
            F.sum("creator_service_fee").cast("decimal(28,2)").alias("creator_service_fee"),
        )
    )


def first_payment_date(ledger: DataFrame) -> DataFrame:
    """Per user and side: first entry date, entries and revenue that day, all entries.

    Entries are first reduced to one row per user, side and date, so a heavy
    payer contributes at most one row per day to the per-user step.
    """
    daily = ledger.groupBy("user_id", "role_type", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    return daily.groupBy("user_id", "role_type").agg(
        F.min("transaction_date").alias("first_transaction_date"),
        F.min_by("n", "transaction_date").cast("bigint").alias("first_day_entries"),
        F.min_by("rev", "transaction_date").cast("decimal(28,2)").alias("first_day_revenue"),
        F.sum("n").cast("bigint").alias("total_entries"),
    )


def daily_fee_revenue(ledger: DataFrame) -> DataFrame:
    """Fee revenue, entries and paying users per day and side."""
    return ledger.groupBy("transaction_date", "role_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("user_id").alias("users"),
    )


def pair_collaborations(ledger: DataFrame) -> DataFrame:
    """Brand entries per (brand, creator) pair: count, days, fees and date range."""
    brand = ledger.where(F.col("role_type") == "brand")
    daily = brand.groupBy("user_id", "counterparty_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    return daily.groupBy(F.col("user_id").alias("brand_id"),
                         F.col("counterparty_id").alias("creator_id")).agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.count(F.lit(1)).cast("bigint").alias("payment_days"),
        F.sum("rev").cast("decimal(28,2)").alias("fees"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    ).withColumn("is_repeat", F.col("payment_days") >= 2)


def brand_scorecard(ledger: DataFrame) -> DataFrame:
    """Per brand: entries, fees, creators paid, repeat creators and active span."""
    pairs = pair_collaborations(ledger)
    return pairs.groupBy(F.col("brand_id").alias("user_id")).agg(
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("fees").cast("decimal(28,2)").alias("fees"),
        F.count(F.lit(1)).cast("bigint").alias("creators"),
        F.count_if("is_repeat").cast("bigint").alias("repeat_creators"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def top_creators_by_revenue(ledger: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` creators with the most creator-side fees, ranked (ties by user id).

    Each task sorts out its own best ``k`` totals; only those are ranked together.
    """
    from pyspark.sql import Window

    totals = ledger.where(F.col("role_type") == "creator").groupBy("user_id").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("fees"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    )
    order = Window.orderBy(F.desc("fees"), F.asc("user_id"))
    return (
        totals.orderBy(F.desc("fees"), F.asc("user_id")).limit(k)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("rank", "user_id", "fees", "entries")
    )
