"""Data quality audits for the landing zone, a pending restatement and the stored payments."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierload import loads
from tierload.audits import (
    inventory,
    landing,
    reconciliation,
    restatements,
    sketches,
    volume,
)
from tierload.functions.columns import collection_size
from tierload.functions.times import time_literal
from tierload.naming import LOAD_STAMP, Layer
from tierload.operators.time_range import filter_time_range
from tierload.payments import lateness
from tierload.payments.schemas import LANDED_PAYMENT_SCHEMA, PAID_AT, PAYMENT_COLUMNS
from tierload.plans.sandbox import RUN_TIME, Sandbox, export, read_landed_lines
from tierload.sources import parse_json_lines

logger = logging.getLogger(__name__)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed lines with their rejection reasons, for repair at the source."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.table(Layer.RAW, "malformed_lines")
    parsed = parse_json_lines(read_landed_lines(spark, data_dir), LANDED_PAYMENT_SCHEMA)
    loads.load_snapshot(parsed.rejects(), table, RUN_TIME)
    return table.read().drop(LOAD_STAMP)


def landing_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per feed and day, including missing days. Log and store invalid object keys."""
    sandbox = Sandbox(spark, data_dir)
    keys = sandbox.table(Layer.RAW, "landing_keys")
    loads.load_snapshot(
        landing.profile_object_keys(sandbox.export("landing_lines")), keys, RUN_TIME
    )
    if n_invalid_keys := keys.read().filter("is_stray").count():
        logger.warning("%d stray keys; see is_stray in %s", n_invalid_keys, keys.table)
    return landing.build_landing_calendar(keys.read())


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of each landed file by JSON value type."""
    return landing.profile_field_types(
        read_landed_lines(spark, data_dir), LANDED_PAYMENT_SCHEMA.names
    )


def distinct_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed records, ignoring field and attribute order."""
    parsed = parse_json_lines(read_landed_lines(spark, data_dir), LANDED_PAYMENT_SCHEMA)
    dedup_columns = [*PAYMENT_COLUMNS, "attrs", "tags"]
    return landing.group_duplicate_records(
        parsed.records("line_id"), dedup_columns, "line_id"
    ).select(
        "first_line_id",
        "payment_id",
        "n_copies",
        collection_size("attrs").alias("n_attrs"),
        collection_size("tags").alias("n_tags"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed and stored payments for each day from 15 April to 31 May 2024."""
    parsed = parse_json_lines(read_landed_lines(spark, data_dir), LANDED_PAYMENT_SCHEMA)
    layer_dfs = parsed.records().select(*PAYMENT_COLUMNS), _stored(spark, data_dir)
    return reconciliation.reconcile_by_day(
        *(
            filter_time_range(df, date(2024, 4, 15), date(2024, 5, 31))
            for df in layer_dfs
        )
    )


def period_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the restatement and report its effect on each month."""
    return restatements.preview_period_load(
        *_read_stored_and_batch(spark, data_dir), PAID_AT
    )


def period_load_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that the restatement would insert, delete or update."""
    stored, batch = _read_stored_and_batch(spark, data_dir)
    return restatements.find_changed_keys(
        stored, batch, PAID_AT, "payment_id", "amount"
    )


def stale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale duplicates that would remain after the restatement changes payment timestamps."""
    stored, batch = _read_stored_and_batch(spark, data_dir)
    return restatements.find_stale_duplicates(stored, batch, PAID_AT, "payment_id")


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monthly partition's row count, freshness, duplicates and missing days."""
    monthly_stats = inventory.profile_months(
        _stored(spark, data_dir), PAID_AT, "payment_id"
    )
    return monthly_stats.withColumnRenamed("n_keys", "n_payments")


def approx_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payment, merchant and account counts, by month and overall."""
    key_columns_by_alias = {
        "approx_payments": "payment_id",
        "approx_merchants": "merchant_id",
        "approx_accounts": "account_id",
    }
    return sketches.estimate_distinct_keys_by_month(
        _stored(spark, data_dir), PAID_AT, key_columns_by_alias
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag per channel to size the lookback window for period loads."""
    return sketches.estimate_arrival_lag(_stored(spark, data_dir), "channel", PAID_AT)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants and accounts with at least 0.5% of all payments."""
    return sketches.find_heavy_hitters(
        _stored(spark, data_dir), ["merchant_id", "account_id"]
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six weeks of daily row counts from pre-April 2024 data and flag low-volume days."""
    payments = _stored(spark, data_dir)
    forecast_start = date(2024, 4, 1)
    model = volume.fit_volume_model(payments, PAID_AT, before=forecast_start)
    report = volume.check_daily_volume(
        payments, PAID_AT, model, forecast_start, date(2024, 5, 12)
    )
    return report.withColumnRenamed("day", "paid_dt")


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a late-arrival classifier on payments before 2024 and score all later payments."""
    labelled = lateness.label_lateness(_stored(spark, data_dir))
    is_training = col(PAID_AT) < time_literal("2024-01-01")
    scored = lateness.fit_lateness(labelled.filter(is_training)).score(
        labelled.filter(~is_training)
    )
    return scored.select("payment_id", PAID_AT, "is_late", "p_late")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return export(spark, data_dir, "ods_payments")


def _read_stored_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _stored(spark, data_dir), export(spark, data_dir, "payment_batch")
