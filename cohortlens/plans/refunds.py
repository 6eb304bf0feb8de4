"""Gross amounts and refunds: what brands paid, what went back, and what the ledger leaves open.

Gross amounts come from the processor's own export (``payment_amounts``), which also says which
charge a refund pays back. Both tables repeat rows; a transaction counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import dates as D
from cohortlens.operators import ledger as LG

MONEY = "decimal(28,2)"


def _total(value) -> F.Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def _amounts(payment_amounts: DataFrame) -> DataFrame:
    return payment_amounts.dropDuplicates(["transaction_id"])


def _refunds(amounts: DataFrame) -> DataFrame:
    """Refunds by the charge that they name: ``transaction_id`` (of the charge), ``refund_id``, amount."""
    return amounts.where(F.startswith("transaction_id", F.lit("re")) & F.col("refunded_transaction_id").isNotNull()).select(
        F.col("refunded_transaction_id").alias("transaction_id"), F.col("transaction_id").alias("refund_id"),
        F.col("gross_amount").alias("refunded"))


def gross_merchandise_value(payments: DataFrame, users: DataFrame, payment_amounts: DataFrame) -> DataFrame:
    """Per month of brand charges: gross and refunded value, fees and the take rate.

    A refund counts in the month of its charge, whenever it was paid. Charges whose gross amount is
    unknown are counted, but add neither value nor fees.
    """
    amounts = _amounts(payment_amounts)
    refunded = _refunds(amounts).groupBy("transaction_id").agg(_total("refunded").alias("refunded"))
    charges = LG.brand_charges(payments, users).join(
        amounts.select("transaction_id", "gross_amount"), "transaction_id", "left").join(
        refunded, "transaction_id", "left")
    fee = F.when(F.col("gross_amount").isNotNull() & (F.col("service_fee") > 0), F.col("service_fee"))
    months = charges.groupBy(D.month_start(D.utc_date(F.col("created_at"))).alias("month")).agg(
        F.count("*").alias("charges"), F.count_if(F.col("gross_amount").isNull()).alias("unpriced_charges"),
        _total("gross_amount").alias("gross_value"), _total("refunded").alias("refunded_value"),
        _total(fee).alias("fees"))
    return months.select(
        "month", "charges", "unpriced_charges", "gross_value", "refunded_value",
        (F.col("gross_value") - F.col("refunded_value")).cast(MONEY).alias("net_value"), "fees",
        F.try_divide(F.col("fees").cast("double"), F.col("gross_value").cast("double")).alias("take_rate"))


def ltv_net_of_refunds(ledger: DataFrame, payments: DataFrame, payment_amounts: DataFrame,
                       as_of=P.DEFAULT_AS_OF, weeks: int = 26) -> DataFrame:
    """Fees of each paying user's first weeks less what refunds took back of them up to ``as_of``."""
    as_of_d = D.date_lit(as_of)
    keys = ["user_id", "role_type"]
    firsts = ledger.groupBy(*keys).agg(F.min("transaction_date").alias("first_transaction_date")).where(
        F.date_add("first_transaction_date", 7 * weeks) <= as_of_d)
    returned = payments.dropDuplicates(["transaction_id"]).where(
        F.startswith("transaction_id", F.lit("re")) & (D.utc_date(F.col("created_at")) <= as_of_d)).select(
        F.col("transaction_id").alias("refund_id"), F.greatest(-F.col("service_fee"), F.lit(0)).alias("fee"))
    refunds = _refunds(_amounts(payment_amounts)).join(returned, "refund_id").groupBy("transaction_id").agg(
        _total("fee").alias("refunded"))
    entries = ledger.join(firsts, keys).where(
        F.col("transaction_date") < F.date_add("first_transaction_date", 7 * weeks)).join(
        refunds, "transaction_id", "left")
    sums = entries.groupBy(*keys, "first_transaction_date").agg(
        _total("revenue").alias("gross_fees"), _total("refunded").alias("refunded_fees"))
    return sums.withColumn("net_fees", (F.col("gross_fees") - F.col("refunded_fees")).cast(MONEY))


def payment_reconciliation(payments: DataFrame, payment_amounts: DataFrame) -> DataFrame:
    """Every disagreement between the ledger and the gross amounts, one row per id and issue."""
    amounts = _amounts(payment_amounts)
    known = payments.select("transaction_id", F.lit(True).alias("is_paid")).distinct()
    both = known.join(amounts, "transaction_id", "full_outer")
    issue = lambda rows, name, amount: rows.select(
        "transaction_id", F.lit(name).alias("issue"), amount.cast(MONEY).alias("amount"))
    gross = F.col("gross_amount")
    named = known.select(F.col("transaction_id").alias("refunded_transaction_id"))
    refunds = amounts.where(F.startswith("transaction_id", F.lit("re")))
    refunded = _refunds(amounts).groupBy("transaction_id").agg(_total("refunded").alias("refunded"))
    over = known.join(amounts.select("transaction_id", "gross_amount"), "transaction_id").join(
        refunded, "transaction_id").where(gross < F.col("refunded"))
    return (
        issue(both.where(F.col("is_paid") & gross.isNull()), "no_amount", F.lit(None))
        .unionByName(issue(both.where("is_paid is null"), "no_payment", gross))
        .unionByName(issue(refunds.join(named, "refunded_transaction_id", "left_anti"), "unlinked_refund", gross))
        .unionByName(issue(over, "over_refunded", F.col("refunded") - gross)))
