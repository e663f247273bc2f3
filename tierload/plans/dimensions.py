"""Maintain the account and tariff dimensions and join them to payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc

from tierload import loads
from tierload.functions.dates import month_range, shift_month
from tierload.functions.times import literal, time_literal
from tierload.loads.surrogate_keys import FIRST_DESCRIBED, KEYED_ON, RUN_DAY
from tierload.naming import CREATED_AT, PARTITION_MONTH, Layer
from tierload.operators.extracts import diff_extracts, list_extract_dates
from tierload.operators.time_range import filter_months
from tierload.operators.versions import (
    VALID_FROM,
    VALID_TO,
    members_at_month_ends,
    number_versions,
)
from tierload.payments import accounts
from tierload.payments.accounts import CHANGED_AT, account_dimension
from tierload.payments.schemas import PAID_AT
from tierload.plans.sandbox import RUN_TIME, Sandbox, export
from tierload.targets import PatchedTable

TARIFF_COLUMNS = ["plan_code", "fee_rate"]


def scd_type1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert account changes as SCD Type 1: those that arrived before 2024, then the rest."""
    sandbox = Sandbox(spark, data_dir)
    table = PatchedTable(
        sandbox.table(Layer.ODS, "accounts", partition_by=loads.key_buckets())
    )
    dimension = account_dimension("tier", "city", "email")
    for batch in _split_at_2024(sandbox.export("account_changes"), CREATED_AT):
        loads.scd_type1(batch, table, dimension, loads.Quarantine.beside(table))
    return table.read().select(
        "account_id", "change_id", CHANGED_AT, *dimension.attributes
    )


def scd_type2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of account tier and city from pre-2024 changes, then the rest."""
    sandbox = Sandbox(spark, data_dir)
    history = PatchedTable(sandbox.table(Layer.ODS, "account_history", VALID_TO))
    dimension = account_dimension("tier", "city")
    for batch in _split_at_2024(sandbox.export("account_changes"), CHANGED_AT):
        loads.scd_type2(batch, history, dimension, loads.Quarantine.beside(history))
    return history.read().drop(PARTITION_MONTH)


def scd_type2_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 account tier history by arrival quarter, including late-arriving changes."""
    sandbox = Sandbox(spark, data_dir)
    history = PatchedTable(sandbox.table(Layer.ODS, "tier_history", VALID_TO))
    for batch in _split_by_arrival_quarter(sandbox.export("account_changes")):
        loads.scd_type2(
            batch, history, account_dimension("tier"), loads.Quarantine.beside(history)
        )
    return number_versions(history.read(), "account_id").select(
        "account_id", col("version_no").cast("int"), "tier", VALID_FROM, VALID_TO
    )


def scd_type2_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 tariff history from monthly snapshots; reloading the latest is a no-op."""
    sandbox = Sandbox(spark, data_dir)
    history = PatchedTable(sandbox.table(Layer.ODS, "tariff_history", VALID_TO))
    snapshots = sandbox.export("tariff_snapshots")
    latest_date = snapshots.agg(F.max("snapshot_dt")).first()[0]
    for batch in snapshots, snapshots.filter(
        col("snapshot_dt") == literal(latest_date)
    ):
        loads.scd_type2_from_extracts(
            batch, history, "merchant_id", "snapshot_dt", TARIFF_COLUMNS
        )
    return history.read().select("merchant_id", VALID_FROM, VALID_TO, *TARIFF_COLUMNS)


def dimension_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign merchant surrogate keys per snapshot, load payment facts and count them by key."""
    sandbox = Sandbox(spark, data_dir)
    snapshots = sandbox.export("tariff_snapshots")
    payments = sandbox.export("ods_payments")
    dim_table = sandbox.table(Layer.ODS, "merchants")
    fact_table = sandbox.table(Layer.ODS, "keyed_payments", partition_by=[RUN_DAY])
    star_schema = loads.Star(
        dim_table, fact_table, "merchant_id", "merchant_key", TARIFF_COLUMNS
    )
    # If there are no snapshots, run an empty load so the tables are still created.
    for day in list_extract_dates(snapshots, "snapshot_dt") or [date.min]:
        star_schema.run(
            day, snapshots.filter(col("snapshot_dt") == literal(day)), payments
        )
    fact_counts = fact_table.read().groupBy("merchant_key").count()
    return (
        dim_table.read()
        .join(fact_counts, "merchant_key", "left")
        .select(
            "merchant_id",
            "merchant_key",
            KEYED_ON,
            FIRST_DESCRIBED,
            *TARIFF_COLUMNS,
            coalesce("count", lit(0)).alias("n_facts"),
        )
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants added, removed or changed in each monthly tariff snapshot."""
    snapshots = export(spark, data_dir, "tariff_snapshots")
    diff_columns = [
        f"{side}.{name} AS {side}_{name}"
        for name in TARIFF_COLUMNS
        for side in ("old", "new")
    ]
    changes = diff_extracts(snapshots, "merchant_id", "snapshot_dt", TARIFF_COLUMNS)
    return changes.selectExpr(
        "snapshot_dt", "merchant_id", "change_kind", *diff_columns
    )


def dimension_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by tier at each month end from January 2023 to June 2024."""
    changes = export(spark, data_dir, "account_changes")
    counts = members_at_month_ends(
        changes,
        "account_id",
        CHANGED_AT,
        "change_id",
        "tier",
        date(2023, 1, 1),
        date(2024, 6, 1),
    )
    return counts.withColumnRenamed("n_members", "n_accounts")


def payments_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored payment with its account's tier and city as of the payment time."""
    stored = export(spark, data_dir, "ods_payments")
    payments = stored.select("payment_id", "account_id", PAID_AT, "amount")
    changes = export(spark, data_dir, "account_changes")
    return accounts.with_account_version(payments, changes, "tier", "city")


def account_merge_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve account merges and count the accounts and payments for each surviving account."""
    sandbox = Sandbox(spark, data_dir)
    survivors = sandbox.table(Layer.ODS, "account_survivors")
    accounts.refresh_survivors(sandbox.export("account_changes"), survivors, RUN_TIME)
    return accounts.rows_by_survivor(sandbox.export("ods_payments"), survivors.read())


def _split_by_arrival_quarter(changes: DataFrame) -> list[DataFrame]:
    """Return one batch per arrival quarter in order, or one empty batch if there are no changes."""
    quarter_starts = changes.select(trunc(CREATED_AT, "quarter")).distinct().collect()
    quarters = [
        month_range(start, shift_month(start, 2)) for (start,) in sorted(quarter_starts)
    ]
    return [filter_months(changes, CREATED_AT, months) for months in quarters] or [
        changes
    ]


def _split_at_2024(changes: DataFrame, time_column: str) -> list[DataFrame]:
    ts = col(time_column)
    cutoff = time_literal("2024-01-01")
    return [changes.filter(ts < cutoff), changes.filter((ts >= cutoff) | ts.isNull())]
