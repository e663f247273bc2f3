"""Standalone examples of the transformations used by loads. These plans write no data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tierload.functions import dates
from tierload.functions.times import literal
from tierload.naming import CREATED_AT
from tierload.operators import distinct, periods, time_range, unions
from tierload.operators.extracts import list_extract_dates
from tierload.payments.schemas import PAID_AT, PAYMENT_COLUMNS
from tierload.plans.sandbox import export

WINDOWS = {
    "none": (None, None),
    "from": (datetime(2024, 1, 10), None),
    "until": (None, datetime(2024, 1, 20)),
    "both": (datetime(2024, 1, 10), datetime(2024, 1, 20)),
    "reversed": (datetime(2024, 1, 20), datetime(2024, 1, 10)),
    "whole_days": (date(2024, 1, 10), date(2024, 1, 20)),
}


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored payments over bounded, open-ended and unbounded time ranges."""
    payments = export(spark, data_dir, "ods_payments")
    aggregations = [
        count("*").alias("n_rows"),
        F.min(CREATED_AT).alias("first_dttm"),
        F.max(CREATED_AT).alias("last_dttm"),
        F.sum("amount").alias("total_amount"),
    ]
    summaries = {
        name: time_range.filter_time_range(payments, start, end).agg(*aggregations)
        for name, (start, end) in WINDOWS.items()
    }
    return unions.union_labelled(summaries, "window_name")


def retain_outside_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored payments that the restatement load retains before and after its period."""
    period = periods.find_period(export(spark, data_dir, "payment_batch"), PAID_AT)
    retained = periods.retain_outside_period(
        export(spark, data_dir, "ods_payments"), period, PAID_AT
    )
    is_before = col(PAID_AT) < literal(period.lo)
    return retained.withColumn("side", when(is_before, "before").otherwise("after"))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's time range, month coverage and gaps that make it unsafe to load."""
    deliveries = export(spark, data_dir, "payment_deliveries")
    return periods.period_bounds(deliveries, PAID_AT, "delivered_dt")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each distinct stored payment row, including its load timestamp."""
    return distinct.count_duplicates(export(spark, data_dir, "ods_payments"))


def union_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the restatement, the legacy charges and each delivery by column position."""
    deliveries = export(spark, data_dir, "payment_deliveries")
    delivery_dfs = [
        deliveries.filter(col("delivered_dt") == literal(day)).drop("delivered_dt")
        for day in list_extract_dates(deliveries, "delivered_dt")
    ]
    other_dfs = [
        export(spark, data_dir, name) for name in ("payment_batch", "legacy_charges")
    ]
    return unions.union_many([*other_dfs, *delivery_dfs])


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three tables with different schemas by name, labelling each row with its source."""
    table_names = ["ods_payments", "payment_batch", "payment_deliveries"]
    tables = {name: export(spark, data_dir, name) for name in table_names}
    return unions.union_labelled(tables, "source_table")


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate the stored payments (without load timestamps) and the restatement."""
    stored = export(spark, data_dir, "ods_payments").select(*PAYMENT_COLUMNS)
    return unions.union_distinct([stored, export(spark, data_dir, "payment_batch")])


def month_start_and_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month start, month end and previous day from each payment's timestamp."""
    return export(spark, data_dir, "ods_payments").select(
        "payment_id",
        PAID_AT,
        dates.month_start(PAID_AT).alias("month_start"),
        dates.month_end(PAID_AT).alias("month_end"),
        dates.previous_day(PAID_AT).alias("previous_day"),
    )
