"""Plans that overwrite time ranges: single restatements, backfills and incremental loads."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tierload import loads
from tierload.functions.times import time_literal
from tierload.loads.incremental import run_log
from tierload.naming import CREATED_AT, LOAD_STAMP, PARTITION_MONTH, Layer
from tierload.operators.time_range import filter_time_range
from tierload.operators.unions import union_many
from tierload.payments.schemas import LANDED_PAYMENT_SCHEMA, PAID_AT, PAYMENT_COLUMNS
from tierload.plans.sandbox import (
    PREVIOUS_RUN_TIME,
    RUN_TIME,
    Sandbox,
    delivery_load_timestamp,
    read_landed_lines,
)
from tierload.sources import parse_json_lines, scan_table
from tierload.storage import Staging
from tierload.targets import PublishedTable

# Minimum row count of a delivery, as a percentage of the rows it replaces.
MIN_DELIVERY_PERCENT = 80

QUARTERLY_RUNS = [
    datetime(2023, 4, 1, 12),
    datetime(2023, 7, 1, 12),
    datetime(2023, 10, 1, 12),
    datetime(2024, 1, 1, 12),
    datetime(2024, 4, 1, 12),
    datetime(2024, 7, 1, 12),
]


def load_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a restatement's time range, preserving months that have no rows in the batch."""
    return _load_restatement(Sandbox(spark, data_dir), clear_gap_months=False)


def period_load_clear_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a restatement's full time range, clearing months that have no rows in the batch."""
    return _load_restatement(Sandbox(spark, data_dir), clear_gap_months=True)


def published_table_period_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an accidental full refresh, run the intended period load, and read the table by name."""
    sandbox = Sandbox(spark, data_dir)
    batch = sandbox.export("payment_batch")
    ods_table = sandbox.table(Layer.ODS, "payments", PAID_AT)
    table = PublishedTable(spark, ods_table.table, f"{sandbox.root}/files")
    loads.copy_rows(sandbox.export("ods_payments"), table)
    previous_version = table.version().number
    loads.load_snapshot(batch, table, RUN_TIME)
    table.restore(previous_version)
    quarantine = loads.Quarantine.beside(table)
    loads.load_period(
        batch, table, RUN_TIME, quarantine=quarantine, clear_gap_months=True
    )
    table.clear_unused()
    return scan_table(spark, sandbox.name, table.table.layered_name)


def files_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a restatement into a month-partitioned folder on two consecutive nights.

    The second run changes only the load timestamp.
    """
    sandbox = Sandbox(spark, data_dir)
    batch = sandbox.export("payment_batch")
    folder = sandbox.folder(Layer.ODS, "payments", PAID_AT)
    loads.copy_rows(sandbox.export("ods_payments"), folder)
    for run_time in RUN_TIME, RUN_TIME.replace(day=2):
        loads.load_period(
            batch, folder, run_time, quarantine=loads.Quarantine.beside(folder)
        )
    return folder.read()


def union_sources_period_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three source extracts by column position, load them, and return monthly totals."""
    sandbox = Sandbox(spark, data_dir)
    sources = [
        sandbox.export("ods_payments").select(*PAYMENT_COLUMNS),
        sandbox.export("legacy_charges"),
        sandbox.export("payment_batch"),
    ]
    batch = union_many(
        filter_time_range(source, end=datetime(2024, 5, 20)) for source in sources
    )
    table = sandbox.table(Layer.ODS, "payments", PAID_AT)
    loads.load_period(batch, table, RUN_TIME, quarantine=loads.Quarantine.beside(table))
    n_payments = count_distinct("payment_id").alias("n_payments")
    return aggregate_by_month(table.read(), n_payments)


def backfill_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the deliveries through the end of May, then resume with the full backlog."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.stored_payments()
    deliveries = sandbox.export("payment_deliveries")
    deliveries_through_may = filter_time_range(
        deliveries, end=date(2024, 5, 31), time_column="delivered_dt"
    )
    for backlog in deliveries_through_may, deliveries:
        loads.load_backlog(backlog, table, "delivered_dt", delivery_load_timestamp())
    return table.read()


def period_load_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries that pass the null-timestamp and row-count checks, and return the audit log."""
    sandbox = Sandbox(spark, data_dir)
    return loads.load_backlog(
        sandbox.export("payment_deliveries"),
        sandbox.stored_payments(),
        "delivered_dt",
        delivery_load_timestamp(),
        min_percent=MIN_DELIVERY_PERCENT,
    )


def late_rows_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments created before 20 May, then reload the months with late-arriving rows."""
    sandbox = Sandbox(spark, data_dir)
    cutoff = datetime(2024, 5, 20)
    table = sandbox.table(Layer.ODS, "payments", PAID_AT)
    source = (
        sandbox.export("ods_payments")
        .drop(LOAD_STAMP)
        .dropna(subset=[PAID_AT, CREATED_AT])
    )
    is_new = col(CREATED_AT) >= time_literal(cutoff)
    loads.load_period(source.filter(~is_new), table, cutoff.replace(hour=3))
    loads.reload_late_months(source, table, cutoff, RUN_TIME)
    grouped_by_month = table.read().groupBy(PARTITION_MONTH)
    return grouped_by_month.agg(
        count("*").alias("n_rows"),
        count_if(is_new).alias("n_new"),
        F.sum("amount").alias("total_amount"),
        F.max(LOAD_STAMP).alias(LOAD_STAMP),
    )


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quarterly incremental extracts from a saved watermark and return the run log.

    Each run sees only the payments that had been loaded by its run time.
    """
    sandbox = Sandbox(spark, data_dir)
    payments = sandbox.export("ods_payments")
    table = sandbox.table(Layer.RAW, "payments", CREATED_AT)
    for run_time in QUARTERLY_RUNS:
        payments_as_of_run = filter_time_range(
            payments, end=run_time, time_column=LOAD_STAMP
        )
        loads.extract_increment(
            payments_as_of_run.select(*PAYMENT_COLUMNS), table, run_time
        )
    runs = run_log(table).read()
    return runs.select(col("run_dttm").cast("date").alias("run_dt"), *runs.columns[1:])


def schema_change_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed payments through May, then an overlapping batch that adds `fee` to the schema."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.table(Layer.RAW, "payments", CREATED_AT)
    parsed = parse_json_lines(read_landed_lines(spark, data_dir), LANDED_PAYMENT_SCHEMA)
    with Staging(spark) as staging:
        records = staging.keep(parsed.records().select(*PAYMENT_COLUMNS, "fee"))
        batch_without_fee = filter_time_range(records, end=date(2024, 5, 31)).select(
            *PAYMENT_COLUMNS
        )
        loads.load_period(batch_without_fee, table, PREVIOUS_RUN_TIME)
        loads.load_period_widening(
            filter_time_range(records, date(2024, 5, 20)), table, RUN_TIME
        )
    return table.read().select(*PAYMENT_COLUMNS, "fee", LOAD_STAMP)


def aggregate_by_month(df: DataFrame, *measures: Column) -> DataFrame:
    """Return the row count, additional measures and total amount for each partition month."""
    return df.groupBy(PARTITION_MONTH).agg(
        count("*").alias("n_rows"), *measures, F.sum("amount").alias("total_amount")
    )


def _load_restatement(sandbox: Sandbox, *, clear_gap_months: bool) -> DataFrame:
    table = sandbox.stored_payments()
    loads.load_period(
        sandbox.export("payment_batch"),
        table,
        RUN_TIME,
        quarantine=loads.Quarantine.beside(table),
        clear_gap_months=clear_gap_months,
    )
    return table.read()
