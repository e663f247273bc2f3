"""Plans that build and restate data marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierload import loads
from tierload.naming import LOAD_STAMP, PARTITION_MONTH, Layer
from tierload.operators.skew import repartition_for_parallelism
from tierload.payments import marts
from tierload.payments.rates import parse_quotes
from tierload.payments.schemas import SETTLEMENT_SCHEMA
from tierload.payments.settlements import daily_settlement_outcomes
from tierload.plans.sandbox import (
    PREVIOUS_RUN_TIME,
    RUN_TIME,
    Sandbox,
    read_merchant_documents,
)
from tierload.sources import parse_csv_lines, scan_table


def ods_to_mart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh `mart_payments` with ODS payment totals by month, merchant and currency."""
    sandbox = Sandbox(spark, data_dir)
    ods_table = sandbox.attached_payments().table
    mart = sandbox.table(Layer.MART, "payments")
    payments = scan_table(spark, ods_table.database, ods_table.layered_name)
    loads.load_snapshot(marts.monthly_merchant_totals(payments), mart, RUN_TIME)
    return mart.read()


def ods_to_mart_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart, then apply a restatement and refresh only the affected months."""
    sandbox = Sandbox(spark, data_dir)
    ods_table = sandbox.stored_payments()
    mart = sandbox.table(Layer.MART, "daily_payments", "paid_dt")
    initial_load_time = PREVIOUS_RUN_TIME.replace(hour=4)
    loads.load_snapshot(
        marts.daily_currency_totals(ods_table.read()), mart, initial_load_time
    )
    marts.restate_daily_mart(sandbox.export("payment_batch"), ods_table, mart, RUN_TIME)
    return mart.read()


def mart_by_merchant_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by the city in each merchant's latest document."""
    sandbox = Sandbox(spark, data_dir)
    mart = sandbox.table(Layer.MART, "city_payments")
    totals = marts.city_totals(
        sandbox.export("ods_payments"), read_merchant_documents(spark, data_dir)
    )
    loads.load_snapshot(totals, mart, RUN_TIME)
    return mart.read().drop(LOAD_STAMP)


def mart_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load month-to-date totals per merchant for the 20 May 2024 run."""
    sandbox = Sandbox(spark, data_dir)
    mart = sandbox.table(Layer.MART, "month_to_date", "paid_dt")
    marts.load_month_to_date(sandbox.export("ods_payments"), mart, date(2024, 5, 20))
    return mart.read().drop(LOAD_STAMP, PARTITION_MONTH)


def mart_settlement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bank settlements with ODS payments and aggregate by day, currency and outcome."""
    sandbox = Sandbox(spark, data_dir)
    mart = sandbox.table(Layer.MART, "settlement_outcomes")
    lines = repartition_for_parallelism(sandbox.export("settlement_lines"))
    settlements = parse_csv_lines(lines, SETTLEMENT_SCHEMA).records()
    outcomes = daily_settlement_outcomes(settlements, sandbox.export("ods_payments"))
    loads.load_snapshot(outcomes, mart, RUN_TIME)
    return mart.read().drop(LOAD_STAMP)


def mart_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched FX quotes and compute monthly payment totals in euros."""
    sandbox = Sandbox(spark, data_dir)
    quotes_table = sandbox.table(Layer.ODS, "fx_quotes")
    mart = sandbox.table(Layer.MART, "payments_eur")
    loads.load_snapshot(
        parse_quotes(sandbox.export("rate_payloads")), quotes_table, RUN_TIME
    )
    totals = marts.base_currency_totals(
        sandbox.export("ods_payments"), quotes_table.read()
    )
    loads.load_snapshot(totals, mart, RUN_TIME)
    return mart.read().drop(LOAD_STAMP)
