"""Reconcile bank settlements against stored payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, trim, upper, when

from tierload.naming import CREATED_AT, LOAD_STAMP
from tierload.operators.distinct import distinct_rows
from tierload.operators.latest import latest_per_key
from tierload.operators.skew import join_lookup


def match_settlements(settlements: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each distinct settlement with its payment's latest version and add an `outcome`.

    The outcome is 'unknown_payment', 'other_currency', 'other_amount' or 'matched', whichever
    applies first. Currency comparison ignores case and leading or trailing spaces.
    """
    versions = payments.select(
        "payment_id", CREATED_AT, LOAD_STAMP, "amount", "currency"
    )
    latest_payments = latest_per_key(
        versions, "payment_id", [CREATED_AT, LOAD_STAMP]
    ).select("payment_id", struct("amount", "currency").alias("paid"))
    settled_currency, paid_currency = (
        upper(trim(name)) for name in ("currency", "paid.currency")
    )
    outcome = (
        when(isnull("paid"), "unknown_payment")
        .when(~settled_currency.eqNullSafe(paid_currency), "other_currency")
        .when(~col("amount").eqNullSafe(col("paid.amount")), "other_amount")
        .otherwise("matched")
    )
    joined = join_lookup(distinct_rows(settlements), latest_payments, "payment_id")
    return joined.withColumn("outcome", outcome).drop("paid")


def daily_settlement_outcomes(settlements: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate settlement counts and amounts by day, currency and outcome."""
    return (
        match_settlements(settlements, payments)
        .groupBy("settled_dt", "currency", "outcome")
        .agg(count("*").alias("n_settlements"), F.sum("amount").alias("total_amount"))
    )
