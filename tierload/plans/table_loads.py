"""Plans for table creation, refreshes, upserts, deletes and archiving."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tierload import loads
from tierload.naming import CREATED_AT, LOAD_STAMP, PARTITION_MONTH, Layer
from tierload.operators.latest import latest_per_key
from tierload.operators.time_range import filter_time_range
from tierload.operators.unions import union_by_name, union_labelled
from tierload.payments.schemas import PAID_AT, PAYMENT_COLUMNS
from tierload.plans.sandbox import PREVIOUS_RUN_TIME, RUN_TIME, Sandbox

RETAINED_MONTHS = 12


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load unpartitioned and monthly tables; ensuring them again is a no-op."""
    sandbox = Sandbox(spark, data_dir)
    batch_df = sandbox.export("payment_batch")
    charges_df = sandbox.export("legacy_charges")
    table_dfs = []
    for layer, period_column in (Layer.RAW, None), (Layer.ODS, PAID_AT):
        table = sandbox.table(layer, "payments", period_column)
        loads.ensure_table(batch_df, table)
        loads.append_rows(batch_df, table, RUN_TIME)
        loads.ensure_table(charges_df, table)
        metadata_columns = {
            "table_name": lit(table.table.layered_name),
            "n_columns": lit(len(table.schema())),
        }
        table_dfs.append(table.read().withColumns(metadata_columns))
    return (
        union_by_name(table_dfs)
        .groupBy("table_name", PARTITION_MONTH)
        .agg(count("*").alias("n_rows"), F.max("n_columns").alias("n_columns"))
    )


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the payments table from a batch, dropping months absent from the batch."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.stored_payments()
    loads.load_snapshot(sandbox.export("payment_batch"), table, RUN_TIME)
    return table.read()


def files_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy charges into a month-partitioned folder, then reload those since July 2023."""
    sandbox = Sandbox(spark, data_dir)
    charges_df = sandbox.export("legacy_charges")
    folder = sandbox.published(Layer.RAW, "charges", "charged_dttm")
    loads.load_snapshot(charges_df, folder, PREVIOUS_RUN_TIME)
    loads.load_snapshot(
        filter_time_range(charges_df, start="2023-07-01"), folder, RUN_TIME
    )
    return folder.read()


def refresh_from_itself(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payments table in place, keeping the latest version of each payment."""
    table = Sandbox(spark, data_dir).stored_payments()
    versions_df = table.read().drop(PARTITION_MONTH)
    latest_df = latest_per_key(versions_df, "payment_id", [CREATED_AT, LOAD_STAMP])
    loads.load_snapshot(latest_df, table, RUN_TIME)
    return table.read()


def load_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the (month, channel) partitions present in the batch."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.stored_payments(partition_by=["channel"])
    loads.load_partitions(sandbox.export("payment_batch"), table, RUN_TIME)
    return table.read().select(*PAYMENT_COLUMNS, LOAD_STAMP, PARTITION_MONTH)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch by payment ID. Updated rows may change partition; unmatched rows are kept."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.stored_payments()
    loads.upsert_by_key(
        sandbox.export("payment_batch"), table, "payment_id", CREATED_AT, RUN_TIME
    )
    return table.read()


def erase_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the payments of every account that was ever merged into another."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.stored_payments()
    changes_df = sandbox.export("account_changes")
    loads.erase_by_key(
        changes_df.dropna(subset="merged_into_id").select("account_id"), table
    )
    return table.read()


def archive_old_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive partitions past retention, retrying a run interrupted after the copy step."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.stored_payments()
    archive = sandbox.folder(Layer.ODS, "payments_archive", PAID_AT)
    loads.copy_to_archive(table, archive, RETAINED_MONTHS, RUN_TIME.date())
    loads.archive_months(table, archive, RETAINED_MONTHS, RUN_TIME.date())
    return (
        union_labelled({"table": table.read(), "archive": archive.read()}, "place")
        .groupBy("place", PARTITION_MONTH)
        .agg(count("*").alias("n_rows"), F.sum("amount").alias("total_amount"))
    )


def multi_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five loads. The first fails on a non-temporal period column without blocking the rest."""
    sandbox = Sandbox(spark, data_dir)

    def build_table_load(
        layer: Layer, name: str, period_column: str | None = None
    ) -> loads.TableLoad:
        strategy = loads.Strategy.PERIOD if period_column else loads.Strategy.SNAPSHOT
        target = sandbox.table(layer, name, period_column)
        return loads.TableLoad(partial(sandbox.export, name), target, strategy)

    table_loads = [
        build_table_load(Layer.MART, "nation", "n_name"),
        build_table_load(Layer.ODS, "orders", "o_orderdate"),
        build_table_load(Layer.RAW, "lineitem", "l_shipdate"),
        build_table_load(Layer.RAW, "events", "ts"),
        build_table_load(Layer.ODS, "customer"),
    ]
    return loads.run_loads(spark, table_loads, RUN_TIME).drop("error")
